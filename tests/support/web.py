"""A fake fetcher that replays recorded responses and counts requests per URL."""

from collections import Counter

from pyspark.sql import DataFrame

from postlens.sources.web import recorded_fetcher


class CountingFetcher:
    def __init__(self, responses: DataFrame):
        self._answer = recorded_fetcher(responses)
        self.requested = Counter()

    def __call__(self, urls: DataFrame) -> DataFrame:
        self.requested.update(row.url for row in urls.collect())
        return self._answer(urls)
