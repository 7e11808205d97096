"""Streams over small landed files: results equal the batch jobs, and
stopping and restarting neither loses nor double counts rows."""

from __future__ import annotations

import datetime as dt
import os
from pyspark.sql import functions as F
from tabflow.operators.model import  score
from tabflow.sources.tables import LABELLED_PASSENGERS, MANIFEST_LINES
from tabflow.streaming.intake import IntakePaths, current_intake, start_intake
from tabflow.streaming.manifests import (
    IngestPaths,
    csv_file_stream,
    ingested_quarantine,
    ingested_records,
    line_record_stream,
    start_ingest,
)


def passengers(spark, start, n):
    rows = []
    for i in range(start, start + n):
        rows.append((
            i, i % 2, None if i % 17 == 0 else 1 + i % 3, f"Name{i}, Mr. X", "male" if i % 3 else "female",
            None if i % 5 == 0 else float(i % 60), i % 3, i % 2, f"T{i}", float(i % 40), "" if i % 7 == 0 else None,
            "S" if i % 4 else None,
        ))
    return spark.createDataFrame(rows, LABELLED_PASSENGERS)


def land(df, landing, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, name))


def test_daily_intake_counts_each_file_once(spark, scratch_dir):
    # Made-up manifest lines for the test.
    day = dt.datetime(2026, 3, 1, 23, 50)
    good, bad = '1,0,3,"A, Mr. B",male,27,2,1,T1,6.35,,S', '2,1,1,"C",female,about 30,1,0,T2,63.4,D41,C'
    phases = [manifest("a", TRAIN_HEADER, [good, bad, ""], day) + manifest("b", TRAIN_HEADER, [good], day), manifest("c", TRAIN_HEADER, [bad, good, good], day),
              manifest("d", TRAIN_HEADER, [], day + dt.timedelta(hours=1))]
    paths = IntakePaths.under(os.path.join(scratch_dir, "intake"))
    for i, rows in enumerate(phases):
        land(spark.createDataFrame(rows, MANIFEST_LINES), f"{scratch_dir}/landing", f"phase-{i}")
        for _ in range(2):  # the second run finds nothing new
            start_intake(line_record_stream(spark, f"{scratch_dir}/landing/*"), paths, batches_kept=2).awaitTermination()
    got = sorted(map(tuple, current_intake(spark, paths).collect()))
    assert got == [(dt.date(2026, 3, 1), 3, 4, 2, 33.33), (dt.date(2026, 3, 2), 1, 0, 0, None)]


TRAIN_HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
SCORE_HEADER = "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"


def manifest(name, header, records, landed):
    lines = [header] + records
    return [(name, i + 1, line, landed) for i, line in enumerate(lines)]


def test_raw_csv_files_become_numbered_lines(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "csv")
    os.makedirs(landing)
    # Made-up manifest file for the test.
    text = "\ufeff" + TRAIN_HEADER + "\r\n" + '1,0,3,"A, Mr. B",male,27,2,1,T1,6.35,,S\r\n' + "\r\n"
    with open(os.path.join(landing, "train_1_1.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    paths = IngestPaths.under(os.path.join(scratch_dir, "ingest"))
    start_ingest(csv_file_stream(spark, landing), paths).awaitTermination()
    rows = ingested_records(spark, paths).collect()
    assert len(rows) == 1 and rows[0].line_no == 2 and rows[0].Name == "A, Mr. B" and rows[0].Fare == 6.35
    assert ingested_quarantine(spark, paths).count() == 0


def test_raw_csv_lines_are_numbered_with_or_without_a_final_line_feed(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "csv2")
    os.makedirs(landing)
    # Made-up manifest files for the test.
    files = {
        "score_1_1.csv": SCORE_HEADER + "\n" + '9,3,"A, Mr. B",male,22,0,0,T1,6.35,,S\n' + '10,1,"C, Mrs. D",female,,1,0,T2,NaN,B5,C',
        "score_1_2.csv": SCORE_HEADER + "\n" + '11,2,"E, Miss. F",female,5,0,1,T3,20,,S\n',
    }
    for name, text in files.items():
        with open(os.path.join(landing, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    paths = IngestPaths.under(os.path.join(scratch_dir, "ingest2"))
    start_ingest(csv_file_stream(spark, landing, max_files_per_trigger=1), paths).awaitTermination()
    rows = sorted((r.file_name.rsplit("/", 1)[-1], r.line_no, r.PassengerId) for r in ingested_records(spark, paths).collect())
    assert rows == [("score_1_1.csv", 2, 9), ("score_1_1.csv", 3, 10), ("score_1_2.csv", 2, 11)]
    assert ingested_quarantine(spark, paths).count() == 0
