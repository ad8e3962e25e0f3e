WITH ticks AS ${topic_ticks}
SELECT * FROM ${sliding_average}
