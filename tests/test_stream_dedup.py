"""The bounded stream dedup over several batches, with rows that arrive late."""

import datetime as dt

from arenalog import schemas as S
from arenalog.streaming import ingest, live


def test_late_first_copies_are_kept(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
    start = dt.datetime(2026, 8, 20)

    def land(*rows):
        """Append (event id, hours after the start) and run the stream over them."""
        spark.createDataFrame([(event, "LogItemPickup", "m", None, None, 0, hours, start + dt.timedelta(hours=hours),
                                start.date()) for event, hours in rows], S.BRONZE).write.mode("append").parquet(source)
        live.dedup_within_days(ingest.file_stream(spark, source, S.BRONZE), out, checkpoint)

    land(("a", 0), ("a", 1), ("b", 2))
    land(("a", 3), ("c", 200))
    # Far behind the newest row: a first copy, a redelivery, and a copy over a day from the kept one.
    land(("late", -300), ("b", 5), ("a", 30))
    kept = live.read_kept_events(spark, out).select("event_id", "kafka_offset").collect()
    assert sorted(map(tuple, kept)) == [("a", 0), ("a", 30), ("b", 2), ("c", 200), ("late", -300)]
