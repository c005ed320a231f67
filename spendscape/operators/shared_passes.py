"""Run independent fits concurrently, sharing each pass over the same cached points."""

from collections.abc import Callable, Collection, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from threading import Lock
from typing import TypeVar

import numpy as np
from pyspark.sql import DataFrame

from spendscape.operators.passes import Merge, Points, Summarise, Summary
from spendscape.session import run_concurrently

Result = TypeVar("Result")
Select = Callable[[np.ndarray], np.ndarray]


def map_with_shared_passes(points: Points, func: Callable, items: Collection) -> dict:
    """Map each item to ``func(points, item)``, sharing passes between the calls.

    The total number of passes is the maximum that any single call needs.
    """
    coordinator = _PassCoordinator(points, len(items))
    shared_points = _PointsProxy(points.rows, route=coordinator.request)

    def process_item(item: object) -> object:
        try:
            return func(shared_points, item)
        finally:
            coordinator.leave()

    return run_concurrently(points.rows.sparkSession, process_item, items)


def fit_subsets(
    points: Points,
    subsets: Sequence[tuple[DataFrame, Select]],
    fit: Callable[[Points], Result],
) -> list[Result]:
    """Apply ``fit`` to each subset of ``points``, using shared passes.

    Each subset is a pair: its DataFrame and a function that selects the same points from a block.
    """

    def fit_subset(shared_points: Points, index: int) -> Result:
        subset_df, select = subsets[index]

        def summarise_subset(summarise: Summarise, merge: Merge) -> Summary:
            return shared_points.summarise(
                lambda block: summarise(select(block)), merge
            )

        return fit(_PointsProxy(subset_df, route=summarise_subset))

    return list(
        map_with_shared_passes(points, fit_subset, range(len(subsets))).values()
    )


class _PassCoordinator:
    """Barrier that waits for a request from every active fit, then runs them in a single pass."""

    def __init__(self, points: Points, n_fits: int) -> None:
        self._points, self._unfinished = points, n_fits
        self._requests: list[tuple[Summarise, Merge, Future]] = []
        self._lock = Lock()

    def request(self, summarise: Summarise, merge: Merge) -> Summary:
        future = Future()
        with self._lock:
            self._requests.append((summarise, merge, future))
            self._run_if_due()
        return future.result()

    def leave(self) -> None:
        with self._lock:
            self._unfinished -= 1
            self._run_if_due()

    def _run_if_due(self) -> None:
        if not self._requests or len(self._requests) < self._unfinished:
            return
        (summarisers, mergers, futures), self._requests = zip(*self._requests), []
        try:
            summaries = self._points.summarise(
                lambda block: [summarise(block) for summarise in summarisers],
                lambda left, right: [
                    merge(a, b) for merge, a, b in zip(mergers, left, right)
                ],
            )
        except Exception as error:
            for future in futures:
                future.set_exception(error)
        else:
            for future, summary in zip(futures, summaries):
                future.set_result(summary)


@dataclass(frozen=True, eq=False, kw_only=True)
class _PointsProxy(Points):
    """A ``Points`` proxy that delegates ``summarise`` to the ``route`` callback."""

    route: Callable[[Summarise, Merge], Summary]

    def summarise(self, summarise: Summarise, merge: Merge = np.add) -> Summary:
        return self.route(summarise, merge)
