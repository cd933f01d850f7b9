"""Precompute parametrised test cases concurrently, since a single case underutilises Spark."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def worked_ahead(request, work, *parameters):
    """Submit ``work`` for each selected test using the fixture; yield futures keyed by parameters."""
    cases = [
        tuple(item.callspec.params[name] for name in parameters)
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {case: pool.submit(work, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
