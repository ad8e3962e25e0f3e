import random
import re

from tests.llm.support import (
    in_order,
    lower_ascii,
    table,
    collect_sorted_tuples,
    with_extra_columns,
)
from tickloom.llm.url_filter import apply_url_rules

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def brute_force_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower_ascii(host)
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_nested_rules_and_skewed_urls_match_brute_force(spark):
    rng = random.Random(9)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))

    def random_path() -> str:
        return "".join(
            ["/", *rng.choices(["x", "y/", "/", ".", "é"], k=4)][: rng.randint(0, 5)]
        )

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [f"http://{random_host()}{random_path()}" for _ in range(1200)] + [
        "http://a.b/x"
    ] * 600
    result_df = apply_url_rules(
        table(spark, enumerate(urls), PAGES), table(spark, rules, RULES)
    )
    expected = [(n, *brute_force_verdict(url, rules)) for n, url in enumerate(urls)]
    assert collect_sorted_tuples(
        result_df, "page_id", "host", "path", "rule", "verdict"
    ) == in_order(expected)


def test_handles_edge_case_urls_rules_and_column_collisions(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow")]
    rules += [("tie.org", "", "allow"), ("tie.org", "", "block")]
    raw_rules = [
        ("NET", "/", "block"),
        *rules,
        ("tie.org", None, "allow"),
        (None, "/", "block"),
        ("com", "/", None),
    ]
    urls = [
        None,
        None,
        "",
        "example.net/en/",
        "://",
        "x://net",
        "x://NET/",
        "x://a.Example.NET/en/?q=/de/#top",
    ]
    urls += [
        "x://badexample.net/en/",
        "x://example.net/EN/",
        "x://example.net:80/en/",
        "x://É.com?u=y://net/",
    ]
    urls += [
        "x://tie.org#/",
        "x://net/\n\x00",
        "x://" + "a." * 5000 + "net/" + "p" * 50_000,
    ]
    pages_df = with_extra_columns(
        table(spark, [(None, url) for url in urls], PAGES),
        "host",
        "verdict",
        "row",
        "url_row",
    )
    result_df = apply_url_rules(pages_df, table(spark, raw_rules, RULES))
    expected = [(url, *brute_force_verdict(url, rules), "url_row") for url in urls]
    assert collect_sorted_tuples(
        result_df, "url", "host", "path", "rule", "verdict", "url_row"
    ) == in_order(expected)


def test_empty_tables(spark):
    result_df = apply_url_rules(
        table(spark, [(1, "x://a/b")], PAGES), table(spark, [], RULES), default="block"
    )
    assert collect_sorted_tuples(result_df, "rule", "verdict") == [(None, "block")]
    assert apply_url_rules(
        table(spark, [], PAGES), table(spark, [("a", "/", "block")], RULES)
    ).isEmpty()
