"""Names, labels and histogram buckets of the metrics that the platform publishes and monitors."""

# Published by the producer.
PRICE = "market_precio_actual"
VOLUME_24H = "market_volumen_24h"
MESSAGES_SENT = "producer_mensajes_total"
SOCKET_ERRORS = "producer_errores_ws_total"
SEND_LATENCY = "producer_kafka_latency_seconds"

# Published by the streaming jobs.
BATCHES = "spark_microbatches_total"
BATCH_DURATION = "spark_batch_duration_seconds"
RECORDS = "spark_registros_total"
STREAM_PRICE = "spark_precio_actual"
PUMP_DUMP_ALERTS = "spark_pump_dump_alertas_total"
PUMP_DUMP_ALERTS_PER_MINUTE = "spark_pump_dump_alertas_1m"
MOVING_AVERAGE = "spark_sma20"
STRENGTH_INDEX = "spark_rsi"

# Target labels that identify a sample's source. Use a unique instance for each deployment.
PRODUCER_TARGET = {"job": "producer", "instance": "producer:8000"}
STREAMING_TARGET = {"job": "streaming", "instance": "streaming:8001"}

# Scraped from hosts and containers.
HOST_CPU = "node_cpu_seconds_total"
HOST_FREE_MEMORY = "node_memory_MemAvailable_bytes"
DISK_FREE = "node_filesystem_avail_bytes"
DISK_SIZE = "node_filesystem_size_bytes"
BYTES_RECEIVED = "node_network_receive_bytes_total"
BYTES_SENT = "node_network_transmit_bytes_total"
CONTAINER_CPU = "container_cpu_usage_seconds_total"
CONTAINER_MEMORY = "container_memory_usage_bytes"
CONTAINER_MEMORY_LIMIT = "container_spec_memory_limit_bytes"

# Label name and value that identify the platform's own containers.
PROJECT_LABEL = "container_label_com_docker_compose_project"
OWN_PROJECT = "marketdata"

# Upper bounds of the histogram buckets, in seconds.
SEND_LATENCY_BOUNDS = (0.001, 0.005, 0.01, 0.05, 0.1, 0.5, 1.0)
BATCH_DURATION_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)

# Scrape intervals in seconds: per-job overrides and the default.
SCRAPE_INTERVALS_S = {"producer": 5, "streaming": 10}
DEFAULT_SCRAPE_INTERVAL_S = 15
