"""Tables that jobs add to."""

from __future__ import annotations

import datetime as dt

from cairn.sources.tables import merge_append


def test_merge_reads_only_the_partitions_of_the_batch(spark, tmp_path):
    path, day = str(tmp_path / "reports"), dt.date(2025, 11, 1)

    def add(rows):
        return merge_append(spark.createDataFrame(rows, "id long, date date"), path, ["id"], partition_by=["date"])

    assert add([(1, day), (2, day), (2, day), (3, day + dt.timedelta(1))]) == 3
    # A damaged file made up for the test: a merge that read this day would fail.
    for file in (tmp_path / "reports" / "date=2025-11-02").glob("*.parquet"):
        file.write_bytes(b"PAR1 damaged PAR1")
    assert add([(1, day), (4, day), (5, day + dt.timedelta(2))]) == 2
    assert sorted(r.id for r in spark.read.parquet(path).where("date != '2025-11-02'").collect()) == [1, 2, 4, 5]
