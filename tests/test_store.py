"""Jobs that write to one table store at the same time."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from martkit.sources.store import TableStore


def test_concurrent_commits_are_all_kept(spark, tmp_path):
    root = str(tmp_path / "store")

    def job(number: int) -> list[int]:
        store = TableStore(spark, root)
        store.replace({"shared": spark.range(number, number + 1)})
        store.append("log", spark.range(number, number + 1))
        return [r.id for r in store.read("shared").collect()]

    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(job, range(24)))
    assert results == [[n] for n in range(24)]
    store = TableStore(spark, root)
    assert store.commits().count() == 24
    assert store.read_appended("log", "id long").count() == 24
