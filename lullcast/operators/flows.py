"""Maximum-flow allocation of surplus supply to demand over capacity-limited links."""

import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    least,
    lit,
    struct,
    try_divide,
)

_FLOW_TOLERANCE = 1e-9

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def allocate_max_flow(links: DataFrame) -> DataFrame:
    """Return the amount `received` per `snapshot` and `taker` under a maximum flow.

    `links` has one row per bigint snapshot and link, with the consumer (`taker`) and its demand
    (`need`), the supplier (`giver`) and its surplus (`spare`), and the link capacity (`limit`).
    Requests are first scaled down pro rata to each supplier's surplus, then to each consumer's
    demand. Remaining surplus is routed along augmenting paths, which never reduce a consumer's
    allocation. A snapshot has at most one row per network link.
    """
    request = least("need", "limit")
    total_requested = F.sum(request).over(Window.partitionBy("snapshot", "giver"))
    total_allocated = F.sum("flow").over(Window.partitionBy("snapshot", "taker"))
    link = struct("taker", "giver", "need", "spare", "limit", "flow")
    return (
        links.repartition("snapshot")
        .withColumn(
            "flow", request * least(try_divide("spare", total_requested), lit(1.0))
        )
        .withColumn(
            "flow", col("flow") * least(try_divide("need", total_allocated), lit(1.0))
        )
        .groupBy("snapshot")
        .agg(array_sort(collect_list(link)).alias("links"))
        .mapInArrow(
            _solve_max_flow_batches, "snapshot bigint, taker string, received double"
        )
    )


def _solve_max_flow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            {"snapshot": snapshot, "taker": consumer, "received": received}
            for snapshot, links in zip(batch["snapshot"].to_pylist(), batch["links"])
            for consumer, received in _FlowNetwork(links.as_py()).fill().items()
        ]
        yield pa.RecordBatch.from_pylist(rows)


class _FlowNetwork:
    """Flow network for one snapshot, with a feasible `flow` on each link."""

    def __init__(self, links: list[dict]):
        self._of_taker = defaultdict(list)
        self._of_giver = defaultdict(list)
        for link in links:
            self._of_taker[link["taker"]].append(link)
            self._of_giver[link["giver"]].append(link)

    def fill(self) -> dict[str, float]:
        """Augment to a maximum flow and return each consumer's total inflow."""
        for consumer, links in self._of_taker.items():
            while _left(links, "need") > _FLOW_TOLERANCE and (
                path := self._path_to_spare(consumer)
            ):
                forward_links, reverse_links = path[::2], path[1::2]
                bottleneck = min(
                    _left(links, "need"),
                    _left(self._of_giver[path[-1]["giver"]], "spare"),
                    *(link["limit"] - link["flow"] for link in forward_links),
                    *(link["flow"] for link in reverse_links),
                )
                for index, link in enumerate(path):
                    link["flow"] += -bottleneck if index % 2 else bottleneck
        return {consumer: _total(links) for consumer, links in self._of_taker.items()}

    def _path_to_spare(self, start: str) -> list[dict] | None:
        """Return the shortest augmenting path to a supplier with remaining surplus, or None."""
        paths, queue = {start: []}, [start]
        for consumer in queue:
            for link in self._of_taker[consumer]:
                if link["limit"] - link["flow"] <= _FLOW_TOLERANCE:
                    continue
                supplier_links = self._of_giver[link["giver"]]
                if _left(supplier_links, "spare") > _FLOW_TOLERANCE:
                    return [*paths[consumer], link]
                for reverse_link in supplier_links:
                    if (
                        reverse_link["flow"] > _FLOW_TOLERANCE
                        and reverse_link["taker"] not in paths
                    ):
                        paths[reverse_link["taker"]] = [
                            *paths[consumer],
                            link,
                            reverse_link,
                        ]
                        queue.append(reverse_link["taker"])
        return None


def _total(links: list[dict]) -> float:
    return sum(link["flow"] for link in links)


def _left(links: list[dict], capacity_field: str) -> float:
    return links[0][capacity_field] - _total(links)
