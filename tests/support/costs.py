"""Shuffle metrics collected from executed Spark plans."""

from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame


class Shuffle(NamedTuple):
    n_rows: int
    n_partitions: int


@dataclass
class CostMetrics:
    shuffles: list[Shuffle] = field(default_factory=list)

    def add(self, df: DataFrame) -> None:
        """Execute the DataFrame's plan and record its shuffle metrics."""
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        self._visit(execution.executedPlan())

    def _visit(self, node) -> None:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            self._visit(node.executedPlan())
        elif name.endswith("QueryStage"):
            self._visit(node.plan())
        elif name == "Exchange":
            self.shuffles.append(
                Shuffle(
                    node.metrics().apply("shuffleRecordsWritten").value(),
                    node.numPartitions(),
                )
            )
        for i in range(node.children().size()):
            self._visit(node.children().apply(i))

    @property
    def shuffled_rows(self) -> int:
        return sum(shuffle.n_rows for shuffle in self.shuffles)

    @property
    def most_rows_per_task(self) -> float:
        return max(shuffle.n_rows / shuffle.n_partitions for shuffle in self.shuffles)
