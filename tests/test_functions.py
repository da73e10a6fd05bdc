from random import Random
from urllib.parse import urlparse

from pyspark.sql.functions import col, lit

from postlens.functions.posts import coordinates_text
from postlens.functions.terms import refine_term, requested_count, words
from postlens.functions.urls import file_stem, url_domain, url_file
from tests.support.rows import create_df


def evaluate(spark, expression, values, data_type="STRING", column_name="value"):
    df = create_df(spark, f"{column_name} {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def test_url_domain_and_file_match_urlparse(spark):
    urls = [
        "http://U:p@Ex.COM:8080/a/b.c.jpg?x=1/2#f",
        "ex.com/a",
        "//m.example",
        "http://a_b.ex.com/x/",
        "http://ex.com/d;p/a.jpg;v=1",
        "https://KÄBÜ.example/a b%20c",
        "http://ex.com?q=/a.png",
        "",
    ]
    parsed = [urlparse(url) for url in urls]
    assert evaluate(spark, url_domain("value"), urls) == [
        p.netloc.lower() for p in parsed
    ]
    assert evaluate(spark, url_file("value"), urls) == [
        p.path.split("/")[-1] for p in parsed
    ]


def test_file_stem_ends_at_first_dot(spark):
    stems = evaluate(spark, file_stem("value"), ["b.c.jpg", "b", ".png", None])
    assert stems == ["b", "b", "", None]


def test_coordinate_rounding_matches_printf_near_ties(spark):
    rng = Random(1)
    near_ties = [float(f"{rng.uniform(-180, 180):.6f}5") for _ in range(2000)]
    points = [[x, -x] for x in [0.0078125, 0.0234375, 1e-9, 38.9, 5e-7, *near_ties]]
    values = [{"coordinates": point} for point in points]
    data_type = "STRUCT<coordinates: ARRAY<DOUBLE>>"
    texts = evaluate(spark, coordinates_text(), values, data_type, "coordinates")
    assert texts == [f"{x:.6f} {y:.6f}" for x, y in points]


def test_requested_count_parses_integer_or_falls_back_to_default(spark):
    cases = {" 3 ": 3, "+2": 2, "-5": -5, "004": 4, "9" * 18: 10**18 - 1}
    cases |= dict.fromkeys(
        ["9" * 19, "2,500", "7.5", "1e3", "3\n", "٣", "", None], 1000
    )
    assert evaluate(spark, requested_count("value"), cases) == list(cases.values())


def test_words_are_split_only_on_ascii_whitespace(spark):
    assert evaluate(spark, words("value"), [" A\tb\va c\xa0d "]) == [
        ["a", "b", "c\xa0d"]
    ]


def test_refine_term_does_not_append_existing_substring(spark):
    refined = evaluate(spark, refine_term(col("value"), lit("#a")), ["x", "#ab", "#A"])
    assert refined == ["x #a", "#ab", "#A #a"]
