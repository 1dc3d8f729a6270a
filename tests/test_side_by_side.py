"""Jobs that run at the same time."""

from threading import Barrier

from quayside.operators.util import side_by_side


def test_jobs_run_at_the_same_time_and_keep_their_order():
    both = Barrier(2, timeout=30)  # opens only when two jobs have reached it

    def job(name):
        both.wait()
        return name

    assert side_by_side([lambda: job("a"), lambda: job("b")]) == ["a", "b"]
