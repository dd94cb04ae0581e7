"""Tests for the per-task workload of the nearest-neighbour search."""

import pytest

from litscope.learning.related import related_articles
from litscope.scale import sizing
from tests.support.rows import make_article, make_df, collect_tuples


@pytest.mark.usefixtures("as_if_large")
def test_rows_per_task_stay_bounded_as_token_count_grows(costs, configure, monkeypatch):
    configure("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1_000, raising=False)
    titles = [" ".join(f"s{i // 2}w{word}" for word in range(50)) for i in range(100)]
    rows = [
        make_article(str(i), title=title, abstract_sections=None)
        for i, title in enumerate(titles)
    ]
    actual = collect_tuples(related_articles(make_df("articles", rows)))
    assert actual == sorted(
        (str(i), str(i ^ 1), 1, pytest.approx(1)) for i in range(100)
    )
    assert costs.most_rows_per_task <= 1_000
