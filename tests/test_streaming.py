"""Tests for streaming jobs with late data, duplicates, restarts and a crash just before a batch commit."""

from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest

from lodeworks.operators.catalog.exports import catalog_entries
from lodeworks.operators.clustering.centroids import Centroids
from lodeworks.operators.clustering.features import assemble_features
from lodeworks.operators.clustering.model import ClusterModel
from lodeworks.operators.clustering.pca import fit_pca
from lodeworks.sources.tables import SCHEMAS, create_local_table
from lodeworks.streaming import logs
from lodeworks.streaming.arrivals import read_line_stream, read_table_stream
from lodeworks.streaming.clusters import IncrementalCentroids, ScoredPoints
from lodeworks.streaming.word_pairs import WordPairCounts
from tests import brute_force
from tests.brute_force import FEATURES
from tests.samples import CATALOG, LOG
from tests.support import (
    assert_same_rows,
    lines_table,
    log_line,
    points_table,
    request_line,
    rows,
)

LOG_BATCHES = [LOG[6:], LOG[1:6], LOG[:1]]
VECTORS = np.random.default_rng(0).normal(size=(60, 4))
FEED = [
    (i, date(2024, 3, 4 + i // 15), *vector)
    for i, vector in enumerate(VECTORS.tolist())
]
INITIAL_CENTROIDS = Centroids.numbered([*VECTORS[:3], [99] * 4])


def delete_last_commit(job):
    """Delete the latest checkpoint commit to simulate a crash between the table write and the commit."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_twice(job, stream_df):
    job.start(stream_df).awaitTermination()
    delete_last_commit(job)
    job.start(stream_df).awaitTermination()


def stream_line_batches(job, *batches):
    input_dir = Path(job.folder, "inbox")
    input_dir.mkdir(exist_ok=True)
    for lines in batches:
        (input_dir / f"{len(list(input_dir.iterdir()))}.txt").write_text(
            "".join(f"{line}\n" for line in lines)
        )
        run_twice(job, read_line_stream(job.spark, str(input_dir)))
    return job.read()


def stream_point_batches(job, *batches):
    input_dir = f"{job.folder}/inbox"
    for records in batches:
        batch_df = create_local_table(job.spark, records, SCHEMAS["measurement_feed"])
        batch_df.coalesce(1).write.parquet(input_dir, mode="append")
        run_twice(
            job,
            assemble_features(
                read_table_stream(job.spark, input_dir, "measurement_feed"), FEATURES
            ),
        )
    return job.read()


def test_ingest_writes_each_line_exactly_once(spark, tmp_path):
    ingested_df = stream_line_batches(
        logs.LogIngest(spark, str(tmp_path)), *LOG_BATCHES
    )
    assert rows(ingested_df.filter("sink = 'quarantine'"), "reason", "line") == [
        ("bad_time", LOG[9]),
        ("too_few_fields", LOG[10]),
        ("too_few_fields", LOG[11]),
    ]
    assert rows(
        ingested_df.filter("sink = 'records'")
        .groupBy("log_date", "download_id")
        .count()
    ) == [
        (date(2017, 3, 23), "crawler-13", 2),
        (date(2017, 3, 23), "crawler-22", 4),
        (date(2017, 3, 23), "crawler-7", 1),
        (date(2017, 3, 24), "crawler-22", 1),
        (date(2017, 3, 24), "crawler-7", 1),
    ]


def test_hourly_activity_counts_late_data_by_event_time(spark, tmp_path):
    assert rows(
        stream_line_batches(logs.HourlyActivity(spark, str(tmp_path)), *LOG_BATCHES)
    ) == [
        (datetime(2017, 3, 23, 10), 4, 1, 4, 1),
        (datetime(2017, 3, 23, 11), 2, 1, 1, 1),
        (datetime(2017, 3, 23, 23), 1, 0, 0, 0),
        (datetime(2017, 3, 24, 0), 2, 0, 0, 0),
    ]


def test_late_data_triggers_and_retracts_alerts(spark, tmp_path):
    job = logs.FailureAlerts(spark, str(tmp_path))
    failure, success = (
        request_line("2024-03-04T10:05:00Z", "a/b", failed=failed)
        for failed in (True, False)
    )
    earlier_alert, later_alert = (
        ("crawler-1", datetime(2024, 3, 4, 10, minute), 6, 3) for minute in (0, 5)
    )
    assert (
        rows(
            stream_line_batches(
                job, [failure] * 3 + [request_line("2024-04-01T00:00:00Z", "a/b")]
            )
        )
        == []
    )
    assert rows(stream_line_batches(job, [success] * 3)) == [earlier_alert, later_alert]
    assert rows(
        stream_line_batches(job, [request_line("2024-03-04T10:10:00Z", "a/b")])
    ) == [earlier_alert]


def test_alerts_accept_arbitrarily_late_data_without_state_store(spark, tmp_path):
    job = logs.FailureAlerts(spark, str(tmp_path), min_requests=1)
    late_line = request_line("2020-03-04T10:05:00Z", "a/b", failed=True)
    alerts_df = stream_line_batches(
        job, [request_line("2024-03-09T00:00:00Z", "a/b")], [late_line], ["no record"]
    )
    assert rows(alerts_df, "window_start") == [
        (datetime(2020, 3, 4, 10, minute),) for minute in (0, 5)
    ]
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_catalog_totals(spark, tmp_path):
    catalog_df = catalog_entries(lines_table(spark, [*CATALOG, CATALOG[1]]))
    assert rows(
        stream_line_batches(
            logs.CatalogActivity(spark, str(tmp_path), catalog_df), *LOG_BATCHES
        )
    ) == [
        ("ann/alpha", 6, 2, datetime(2017, 3, 23, 10, 15)),
        ("bob/beta", 1, 0, datetime(2017, 3, 23, 11, 30)),
        ("cy/gamma", 1, 1, datetime(2017, 3, 23, 23, 59, 59)),
    ]


def test_index_deduplicates_across_utc_offsets_and_batches(spark, tmp_path):
    job = logs.ClientIndex(spark, str(tmp_path))
    same_instant_line = LOG[0].replace("10:00:01+00:00", "15:30:01+0530")
    summary_df = stream_line_batches(job, LOG, [same_instant_line], ["no record"])
    assert [row[:3] for row in rows(summary_df)] == [
        ("crawler-13", 2, 2),
        ("crawler-22", 4, 2),
        ("crawler-7", 2, 2),
    ]
    assert job.lookup("crawler-22").count() == 4


def test_streams_handle_boundary_timestamps(spark, tmp_path):
    boundary_lines = [
        log_line("0001-01-01T00:00:00+02"),
        log_line("9999-12-31T23:59:59-05:00"),
    ]
    for name in ("index", "ingest"):
        (tmp_path / name).mkdir()
    summary_df = stream_line_batches(
        logs.ClientIndex(spark, f"{tmp_path}/index"), boundary_lines, boundary_lines
    )
    assert rows(summary_df, "distinct_records") == [(2,)]
    ingested_df = stream_line_batches(
        logs.LogIngest(spark, f"{tmp_path}/ingest"), boundary_lines
    )
    assert rows(ingested_df.dropna(subset=["log_date"]), "sink") == [("records",)] * 2


def test_word_pair_counts_accumulate_across_batches(spark, tmp_path):
    counts_df = stream_line_batches(
        WordPairCounts(spark, str(tmp_path)),
        ["1\ta b c"],
        ["no tab"],
        ["1\ta b", "2\tB a"],
    )
    assert rows(counts_df) == [("a b", 2), ("a c", 1), ("b a", 1)]


def test_duplicate_points_are_scored_once(spark, tmp_path):
    points_df = points_table(spark, VECTORS)
    model = ClusterModel(
        INITIAL_CENTROIDS, fit_pca(points_df, width=4), tuple(FEATURES)
    )
    model.save(spark, f"{tmp_path}/model.json")
    invalid_point = (99, date(2024, 3, 4), 1.0, None, 1.0, float("nan"))
    job = ScoredPoints(spark, str(tmp_path), f"{tmp_path}/model.json")
    scored_df = stream_point_batches(
        job, FEED[20:] + FEED[50:], [*FEED[:30], invalid_point]
    )

    distances = ((VECTORS[:, None] - INITIAL_CENTROIDS.positions) ** 2).sum(axis=2)
    centred = VECTORS - VECTORS.mean(axis=0)
    components = np.linalg.svd(centred)[2][:2]
    components *= np.sign([max(component, key=abs) for component in components])[
        :, None
    ]
    expected = zip(
        range(len(VECTORS)),
        distances.argmin(axis=1),
        distances.min(axis=1),
        *components @ centred.T,
    )
    assert_same_rows(
        rows(scored_df, "point_id", "cluster_no", "sq_dist", "pc1", "pc2"), expected
    )


@pytest.mark.parametrize(
    ("deliveries", "steps"),
    [
        (
            [FEED[:30] + FEED[:5], FEED[30:] + FEED[:5]],
            [(4, 0, 15), (5, 15, 30), (6, 30, 45), (7, 45, 60)],
        ),
        (
            [FEED[:20] + FEED[45:], FEED[20:45], FEED[:5]],
            [(4, 0, 15), (5, 15, 20), (7, 45, 60), (7, 20, 45)],
        ),
    ],
    ids=["whole dates in order", "late points step forward"],
)
def test_each_point_updates_centroids_exactly_once(spark, tmp_path, deliveries, steps):
    daily_batches = [
        (date(2024, 3, day), VECTORS[start:end]) for day, start, end in steps
    ]
    expected = {
        row[:2]: row
        for row in brute_force.fit_daily_centroids(
            daily_batches, INITIAL_CENTROIDS.positions
        )
    }
    history_df = stream_point_batches(
        IncrementalCentroids(spark, str(tmp_path), INITIAL_CENTROIDS), *deliveries
    )
    assert_same_rows(
        [(*row[:3], *row.features) for row in history_df.collect()], expected.values()
    )
