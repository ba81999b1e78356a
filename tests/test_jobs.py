"""End-to-end tests for the jobs on real files, via the Python API and the CLI."""

import gzip
import json

import numpy as np
import pandas as pd
import pytest

from lodeworks.cli import main
from lodeworks.jobs import catalogs, features, logs
from lodeworks.operators.logs.index import INDEX_FIELDS
from lodeworks.sources.text import read_feature_csv
from lodeworks.streaming.word_pairs import WordPairCounts
from tests import brute_force
from tests.samples import CATALOG, LOG
from tests.support import log_line, rows, track_scan_metrics

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def file_of(tmp_path):
    def write_file(name, lines):
        content = "".join(f"{line}\n" for line in lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
        return str(tmp_path / name)

    return write_file


def read_output_lines(output_dir):
    assert (output_dir / "_SUCCESS").exists()
    return sorted(
        line
        for file in output_dir.glob("part-*")
        for line in file.read_text().splitlines()
    )


def test_prints_log_statistics_for_gzip_file(file_of, capsys):
    assert main(["log-statistics", file_of("log.txt.gz", LOG)]) == 0
    assert "|top_repo|ann/alpha|3|" in capsys.readouterr().out.replace(" ", "")


def test_index_count_matches_log_count(spark, file_of):
    path = file_of("log.txt", LOG)
    assert rows(logs.index_log(spark, path, "crawler-22")) == [
        ("crawler-22", 4, 3, 2, 2, "ann/alpha", 3)
    ]
    assert rows(logs.index_log(spark, file_of("empty.txt", [""]), "x")) == [
        ("x", 0, 0, 0, 0, None, None)
    ]


def test_index_build_and_lookup_by_field(spark, file_of, tmp_path, capsys):
    path = file_of("log.txt", LOG)
    assert (
        main(["index-build", path, f"{tmp_path}/bag", "debug_level", "timestamp"]) == 0
    )
    assert (
        main(["index-build", path, f"{tmp_path}/set", "timestamp", "--distinct"]) == 0
    )
    assert (
        logs.look_up_records(
            spark, f"{tmp_path}/bag", "timestamp", "2017-03-23T10:00:01Z"
        ).count()
        == 2
    )
    assert (
        logs.look_up_records(
            spark, f"{tmp_path}/set", "timestamp", "2017-03-23T10:00:01Z"
        ).count()
        == 1
    )
    assert main(["index-lookup", f"{tmp_path}/bag", "debug_level", "ERROR"]) == 0
    assert (
        "|crawler-7|retriever.rb|Failed to load Repo cy/gamma|"
        in capsys.readouterr().out
    )
    with pytest.raises(ValueError, match="cannot index by"):
        logs.build_field_index(
            spark, f"{tmp_path}/no-such-log", f"{tmp_path}/other", ["rest"]
        )


def test_preview_preserves_file_and_split_order(spark, file_of, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "300")
    lines = [log_line(rest=f"step {99 - i}") for i in range(30)]
    file_of("b.log", lines[3:])
    file_of("a.log.gz", ["no record", *lines[:3]])
    preview = logs.preview_log(spark, str(tmp_path), "download_id").collect()
    assert [(row.index_key, row.rest) for row in preview] == [
        ("crawler-1", f"step {99 - i}") for i in range(10)
    ]


def test_multi_field_preview_scans_log_once(spark, file_of):
    path = file_of("log.gz", [log_line(rest=f"step {i}") for i in range(50)])
    with track_scan_metrics(spark) as scan_metrics:
        preview = rows(
            logs.preview_log(spark, path, INDEX_FIELDS), "field_name", "rest"
        )
    assert preview == sorted(
        (field, f"step {i}") for field in INDEX_FIELDS for i in range(10)
    )
    assert scan_metrics["rows"] == 50


# Synthetic input with empty, malformed and duplicate lines.
@pytest.mark.parametrize(
    "lines, shown",
    [
        ([], 0),
        (["", " ", "no record"], 0),
        (LOG, 9),
        (["", log_line(client="", stage="", level=""), *LOG, *LOG], 10),
    ],
)
def test_multi_field_preview_matches_single_field_previews(
    spark, file_of, lines, shown
):
    path = file_of("log.txt", lines)
    expected = [
        (field, *row)
        for field in INDEX_FIELDS
        for row in rows(logs.preview_log(spark, path, field))
    ]
    assert len(expected) == shown * len(INDEX_FIELDS)
    assert rows(logs.preview_log(spark, path, INDEX_FIELDS)) == sorted(expected)


@pytest.mark.parametrize("field", ["rest", ["download_id", "rest"]])
def test_preview_rejects_unknown_field_before_reading(spark, tmp_path, field):
    with pytest.raises(ValueError, match="cannot index by 'rest'"):
        logs.preview_log(spark, f"{tmp_path}/no-such-log", field)


def test_exports_joined_records(spark, file_of, tmp_path):
    paths = file_of("log.gz", LOG), file_of("catalog.csv", CATALOG)
    assert rows(
        catalogs.export_catalog_matches(spark, *paths, f"{tmp_path}/keyed"),
        "id",
        "download_id",
    ) == [
        ("1", "crawler-13"),
        ("1", "crawler-22"),
        ("1", "crawler-22"),
        ("2", "crawler-22"),
        ("3", "crawler-7"),
    ]
    assert main(["catalog-export", *paths, f"{tmp_path}/all", "--match-null-keys"]) == 0
    assert spark.read.parquet(f"{tmp_path}/all").count() == 6


def test_catalog_jobs(spark, file_of, tmp_path):
    path = file_of("catalog.csv", CATALOG)
    match_counts_df = catalogs.count_catalog_matches(
        spark, file_of("log.gz", LOG), path
    )
    assert rows(match_counts_df) == [(False, 5, 2), (True, 6, 2)]
    assert catalogs.ingest_catalog(spark, path, f"{tmp_path}/out").count() == 6
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/sink=quarantine")
    assert rows(quarantine_df, "line") == [(CATALOG[6],), (CATALOG[0],)]


def test_word_pairs_does_not_overwrite_existing_output(file_of, tmp_path, capsys):
    path = file_of("sentences.txt", ["1\ta b c b", "no tab"])
    assert main(["word-pairs", path, f"{tmp_path}/out"]) == 0
    assert main(["word-pairs", path, f"{tmp_path}/out", "--adjacent"]) == 1
    assert "will not be overwritten" in capsys.readouterr().err
    assert read_output_lines(tmp_path / "out") == ["a b\t2", "a c\t1"]
    assert main(["word-pairs", path, f"{tmp_path}/bigrams", "--adjacent"]) == 0
    assert read_output_lines(tmp_path / "bigrams") == ["a b\t1", "b c\t1", "c b\t1"]


def test_matrix_square_reruns_after_failure_and_accepts_own_output(file_of, tmp_path):
    path = file_of("matrix.tsv", ["row\tcolumn\tvalue", "0\t1\t2", "1\t0\t-3"])
    assert main(["matrix-square", path, f"{tmp_path}/square", "--size", "1"]) == 1
    assert not (tmp_path / "square").exists()
    assert main(["matrix-square", path, f"{tmp_path}/square", "--size", "2"]) == 0
    assert main(["matrix-square", f"{tmp_path}/square", f"{tmp_path}/fourth"]) == 0
    assert read_output_lines(tmp_path / "fourth") == ["0\t0\t36", "1\t1\t36"]


def test_writes_cosine_similarity_at_full_precision(file_of, tmp_path):
    path = file_of("matrix.tsv", ["0\t0\t1", "1\t0\t1", "1\t1\t1"])
    assert main(["matrix-cosine", path, f"{tmp_path}/out"]) == 0
    cosine = 1 / 2**0.5
    assert read_output_lines(tmp_path / "out") == [
        "0\t0\t1.0",
        f"0\t1\t{cosine}",
        f"1\t0\t{cosine}",
        "1\t1\t1.0",
    ]


def test_feature_ingest_infers_columns_assigns_ids_and_quarantines_invalid_rows(
    spark, file_of, tmp_path
):
    # Synthetic feature file whose last four rows are intentionally invalid.
    lines = [
        "petal.length,width,kind",
        '1,2.5,"a, ""b"""',
        "3,1e-3,",
        ",1,a",
        "NaN,1,a",
        "1,-Infinity,a",
        "long,1,a",
    ]
    points_df = features.ingest_features(
        spark, file_of("features.csv", lines), f"{tmp_path}/out"
    )
    assert rows(points_df) == [(0, [1.0, 2.5]), (1, [3.0, 0.001])]
    rejected_by_id = dict(
        rows(
            spark.read.parquet(f"{tmp_path}/out/sink=quarantine"),
            "point_id",
            "rejected",
        )
    )
    assert list(rejected_by_id) == [2, 3, 4, 5]
    assert json.loads(rejected_by_id[5]) == {
        "point_id": 5,
        "petal.length": "long",
        "width": 1,
        "kind": "a",
    }


def test_clustering_feature_file_matches_brute_force(spark, data_dir, tmp_path):
    pd.read_parquet(f"{data_dir}/measurements.parquet").to_csv(
        tmp_path / "features.csv", index=False
    )
    points_pdf, points = brute_force.load_points(data_dir)
    result = features.cluster_features(
        spark, f"{tmp_path}/features.csv", f"{tmp_path}/out", seed=3
    )
    ids, labels, distances, *projected_points = np.array(rows(result.points)).T
    assert list(ids) == list(points_pdf.point_id)
    assert brute_force.misassigned_fraction(points, labels, distances, 1e-9) == 0
    np.testing.assert_allclose(
        np.transpose(projected_points), brute_force.project(points, points), atol=1e-9
    )
    _, positions, *projected_centroids = zip(*rows(result.centroids))
    np.testing.assert_allclose(
        np.transpose(projected_centroids),
        brute_force.project(np.array(positions), points),
        atol=1e-9,
    )


def test_clustering_without_ids_is_independent_of_partitioning(
    spark, file_of, tmp_path, setting
):
    path = file_of(
        "features.csv", ["x,y,kind", *[f"{i},{i * i % 17},a" for i in range(100)]]
    )
    results = []
    for split_bytes in ("100000", "100"):
        setting("spark.sql.files.maxPartitionBytes", split_bytes)
        clustering = features.cluster_features(
            spark, path, f"{tmp_path}/{split_bytes}", max_iterations=1
        )
        results.append(rows(clustering.points, "point_id", "cluster_no"))
    assert read_feature_csv(spark, path).rdd.getNumPartitions() > 5
    assert results[0] == results[1]
    assert [point_id for point_id, _ in results[0]] == list(range(100))


def test_cluster_command_fails_with_too_few_points(file_of, tmp_path):
    assert (
        main(
            [
                "cluster",
                file_of("features.csv", ["x,y,kind", "1,2,a", "3,4,b"]),
                f"{tmp_path}/out",
            ]
        )
        == 1
    )
    assert not (tmp_path / "out").exists()


def test_saved_model_resolves_features_by_name_when_scoring(spark, file_of, tmp_path):
    training_path = file_of("features.csv", ["x,y,kind", "0,0,a", "10,0,b"])
    assert main(["cluster", training_path, f"{tmp_path}/fit", "--clusters", "2"]) == 0
    model_path = f"{tmp_path}/fit/model.json"
    assert (
        main(
            [
                "score",
                model_path,
                file_of("other.csv", ["x,z,kind", "1,2,a"]),
                f"{tmp_path}/out",
            ]
        )
        == 1
    )
    assert (
        main(
            ["score", model_path, file_of("new.csv", ["y,x", "2,9"]), f"{tmp_path}/out"]
        )
        == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out"), "sq_dist", "pc1") == [(5.0, 4.0)]


def test_matrix_check_and_product_commands(file_of, tmp_path, capsys):
    left_path = file_of("left.tsv", ["0\t1\t2", "0\t2\t1"])
    right_path = file_of("right.tsv", ["1\t0\t3", "2\t0\t4"])
    assert main(["matrix-check", left_path, "2"]) == 0
    assert "|2|0|2|0|0|0|0|2|1|2|" in capsys.readouterr().out.replace(" ", "")
    assert main(["matrix-product", left_path, right_path, f"{tmp_path}/out"]) == 0
    assert read_output_lines(tmp_path / "out") == ["0\t0\t10"]


def test_query_command_writes_named_query_result(spark, data_dir, tmp_path):
    assert main(["query", "hourly_activity", data_dir, f"{tmp_path}/out"]) == 0
    assert rows(spark.read.parquet(f"{tmp_path}/out"), "hour") == [
        (hour,) for hour in range(24)
    ]
    with pytest.raises(SystemExit, match="2"):
        main(["query", "no_such_query", data_dir, f"{tmp_path}/other"])


def test_follow_command_processes_each_file_once(spark, file_of, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name in ("monday.txt", "tuesday.txt.gz"):
        file_of(f"inbox/{name}", ["1\ta b"])
        assert (
            main(["follow", "word-pairs", f"{tmp_path}/inbox", f"{tmp_path}/live"]) == 0
        )
    assert rows(WordPairCounts(spark, f"{tmp_path}/live").read()) == [("a b", 2)]
