"""Low-stock reminders and jobs that go on in another process, on made-up movements."""

import datetime as dt
import os
import random
import subprocess
import sys

from pyspark.sql import functions as F

from shelflife.sources.schemas import STOCK_MOVE
from shelflife.streaming import reminders

START = dt.datetime(2024, 1, 1)


def _move(n, medicine, kind, units, day):
    return n, medicine, None, kind, units, START, START + dt.timedelta(days=day)


def _reminders(spark, folder, drops):
    """Reminders after each drop of moves has gone through its own run of the stream."""
    for i, drop in enumerate(drops):
        spark.createDataFrame(drop, STOCK_MOVE).coalesce(1).write.mode("append").parquet(f"{folder}/feed")
        feed = spark.readStream.schema(STOCK_MOVE).parquet(f"{folder}/feed")
        reminders.start_reorder_reminders(feed, f"{folder}/waits", f"{folder}/checkpoint").awaitTermination()
    clock = F.lit(max(m[6] for drop in drops for m in drop).isoformat()).cast("timestamp_ntz")
    found = reminders.read_reorder_reminders(spark, f"{folder}/waits", clock).collect()
    return sorted((r["medicine_id"], (r["low_since"] - START).total_seconds() / 86400, (r["due_at"] - r["low_since"]).days, r["on_hand_units"]) for r in found)


def test_reminders_after_a_week_without_delivery(spark, scratch_dir):
    moves = [
        _move(1, 1, "purchase", 50, 0), _move(2, 1, "sale", 45, 1), _move(3, 1, "sale", 1, 8), _move(4, 1, "sale", 1, 9),  # low from day 1; what is sold on the due day counts
        _move(5, 2, "purchase", 5, 0), _move(6, 2, "purchase", 1, 7), _move(7, 2, "adjustment", 20, 15),  # a delivery on the due day begins a new wait
        _move(8, 3, "sale", 2, 3), _move(9, 3, "purchase", 1, 3), _move(10, 3, "lost", 9, 4),  # one instant; other kinds are ignored
        _move(11, 4, "purchase", 10, 0), _move(12, 5, "sale", 1, 12), _move(13, 4, "sale", 0, 15)]
    want = [(1, 1.0, 7, 4), (2, 7.0, 7, 6), (3, 3.0, 7, -1)]
    assert _reminders(spark, f"{scratch_dir}/once", [moves]) == want
    moves.sort(key=lambda m: m[6])
    assert _reminders(spark, f"{scratch_dir}/parts", [moves[:4], moves[4:8], moves[8:]]) == want


def _plain(moves, threshold=10, days=7):
    """Every wait followed by its definition, medicine by medicine."""
    clock, rows = max(m[6] for m in moves), []
    for medicine in {m[1] for m in moves}:
        stock, levels = 0, []
        for now in sorted({m[6] for m in moves if m[1] == medicine}):
            own = [m for m in moves if m[1] == medicine and m[6] == now]
            stock += sum(-m[4] if m[3] == "sale" else m[4] for m in own)
            levels.append((now, stock, any(m[3] == "purchase" and m[4] > 0 for m in own)))
        for i, (since, level, delivered) in enumerate(levels):
            due = since + dt.timedelta(days=days)
            if level < threshold and (i == 0 or levels[i - 1][1] >= threshold or delivered) and clock > due:
                later = [x for x in levels[i + 1:] if x[0] <= due]
                if not any(d or s >= threshold for _, s, d in later):
                    rows.append((medicine, (since - START).total_seconds() / 86400, days, later[-1][1] if later else level))
    return sorted(rows)


def test_reminders_match_the_definition_over_three_runs(spark, scratch_dir):
    rng = random.Random(6)
    moves = sorted((_move(n, rng.randint(1, 12), rng.choice(["purchase", "sale", "sale", "adjustment"]), rng.randint(-2, 9), rng.randint(0, 240) / 4) for n in range(300)), key=lambda m: m[6])
    cuts = [i for i in range(1, 300) if moves[i][6] != moves[i - 1][6]]
    first, second = cuts[len(cuts) // 3], cuts[len(cuts) // 2]
    assert len(_plain(moves)) > 10
    assert _reminders(spark, scratch_dir, [moves[:first], moves[first:second], moves[second:]]) == _plain(moves)


RUN = """
import sys
from shelflife.plans import jobs
from shelflife.session import build_session
folder, state = sys.argv[1:]
spark = build_session(master="local[2]", conf={"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2",
                      "spark.checkpoint.dir": state, "spark.sql.warehouse.dir": state + "/warehouse"})
for job in (jobs.export_reports, jobs.stream_monthly_revenue, jobs.stream_stock_move_ingest, jobs.stream_sale_item_ingest, jobs.stream_stock_alerts):
    print("rows", job.__name__, job(spark, folder).count())
"""


def test_a_second_process_goes_on_where_the_first_ended(scratch_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    seen = []
    for _ in range(2):
        run = subprocess.run([sys.executable, "-c", RUN, folder, f"{scratch_dir}/state"], capture_output=True, text=True, check=True)
        rows = [line for line in run.stdout.splitlines() if line.startswith("rows")]
        # What a job adds lies in its own folder; the second run reads nothing again and replaces the export.
        files = sum(name.endswith((".parquet", ".csv")) for top, _, names in os.walk(f"{scratch_dir}/state/shelflife") for name in names)
        seen.append((rows, files))
    assert len(seen[0][0]) == 5 and seen[0] == seen[1]
