import threading

from lotline.session import at_once


def test_independent_jobs_run_at_the_same_time_and_keep_their_order():
    met = threading.Barrier(2, timeout=20)

    def job(name):
        met.wait()
        return name

    assert at_once([lambda: job("a"), lambda: job("b")]) == ["a", "b"]
