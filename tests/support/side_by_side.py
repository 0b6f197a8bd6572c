"""Run parametrized test cases concurrently, since small queries spend most of their time in Spark's planner."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor


def start_cases(
    request, test_name: str, check: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``check(**params)`` for each selected case and yield the futures by node ID. For use in fixtures."""
    cases = [
        item
        for item in request.session.items
        if item.module is request.module and item.originalname == test_name
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            case.nodeid: pool.submit(check, **case.callspec.params) for case in cases
        }
        pool.shutdown(cancel_futures=True)
