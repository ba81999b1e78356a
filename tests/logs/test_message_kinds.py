"""Check inferred message kinds against the templates used to generate the messages."""

import random
import string

from lodeworks.operators.logs.message_kinds import summarize_message_kinds
from lodeworks.operators.logs.parsing import parse_log_records
from lodeworks.plans import inputs, logs
from tests.support import API, lines_table, log_line, rows

# Synthetic message formats, each mapped to its expected template and record count.
MESSAGE_TEMPLATES = {
    "Successful request. URL: "
    + API
    + "{name}/x": ("Successful request. URL: <*>", 400),
    "Failed request. URL: " + API + "{name}/x": ("Failed request. URL: <*>", 90),
    "Account {name} is known": ("Account <*> is known", 300),
    'Batch closed after {number} ms {{"{name}": 1, "b": 2}}': (
        "Batch closed after <*> ms <*>",
        200,
    ),
    "": ("", 9),
}


def random_name(rng):
    return "".join(rng.sample(string.ascii_lowercase, 8))


def test_infers_one_kind_per_template_and_flags_new_failure(spark):
    rng = random.Random(1)
    lines = [
        log_line(
            rest=message_format.format(name=random_name(rng), number=rng.randrange(999))
        )
        for message_format, (_, count) in MESSAGE_TEMPLATES.items()
        for _ in range(count)
    ]
    lines.append(log_line("2024-03-09T10:00:00Z", rest="Disk is full", level="ERROR"))
    kinds = summarize_message_kinds(parse_log_records(lines_table(spark, lines)))
    assert rows(kinds, "template", "records") == sorted(
        [*MESSAGE_TEMPLATES.values(), ("Disk is full", 1)]
    )
    flagged_df = kinds.filter("is_rare or is_new")
    assert rows(flagged_df, "template", "is_rare", "is_new") == [
        ("Disk is full", True, True)
    ]
    assert rows(kinds.filter("problems > 0"), "problems") == [(1,), (90,)]


def test_truncated_messages_merge_into_their_kind_and_single_words_remain_separate(
    spark,
):
    full_message = "Batch closed after 12 ms"
    unrelated_messages = ["Abort", "Batch lost", "Halt", "Panic", "Timeout"]
    # The messages are truncated on purpose to simulate corruption.
    messages = (
        [full_message] * 100
        + [full_message[:end] for end in range(1, len(full_message))]
        + unrelated_messages
    )
    records = parse_log_records(
        lines_table(spark, [log_line(rest=message) for message in messages])
    )
    expected = [
        ("Batch closed after <*> ms", 123, 23),
        *[(message, 1, 0) for message in unrelated_messages],
    ]
    kinds = summarize_message_kinds(records, rare_share=0.2)
    assert rows(kinds, "template", "records", "cut_short") == sorted(expected)


def test_empty_log_returns_no_kinds(spark):
    assert (
        rows(summarize_message_kinds(parse_log_records(lines_table(spark, [None, ""]))))
        == []
    )


def test_top_kinds_cover_nearly_all_records(spark, data_dir):
    sizes = sorted(
        (row.records for row in logs.log_message_clusters(spark, data_dir).collect()),
        reverse=True,
    )
    assert sum(sizes) == inputs.records(spark, data_dir).count()
    assert sum(sizes[:25]) > 0.99 * sum(sizes)


def test_detects_failures_among_normal_variants_and_between_or_inside_payloads(spark):
    common_messages = [
        f"Sync of mirror {verb} today" for verb in ("started", "finished", "queued")
    ]
    common_messages += [
        f"Lease failed while {verb}" for verb in ("waiting", "writing", "reading")
    ]
    common_messages += [
        "Job {id=1} done {ok}",
        'Run {"errors": 0, "at": {"x": 1}}',
        "Fetched ann/error-pages",
    ]
    failures = [
        "Sync of mirror failed today",
        "Lease failed while closing",
        "Run {state=failed}",
    ]
    failures += ["Job {id=2} Failed with disk error {code=5}"]
    messages_with_body = [
        'Sync of mirror queued today ? body: {"a": 1}',
        'Fetched a/b ? body: {"a": 1, "cut',
    ]
    lines = [log_line(rest=message) for message in common_messages * 700]
    lines += [
        log_line("2024-03-17T10:00:00Z", rest=message)
        for message in failures + messages_with_body
    ]
    kinds = summarize_message_kinds(
        parse_log_records(lines_table(spark, lines))
    ).collect()
    assert len(kinds) == len(common_messages) + len(failures)
    assert sum(kind.is_failure for kind in kinds) == 3 + len(failures)
    assert {
        kind.template: kind.problems for kind in kinds if kind.is_rare and kind.is_new
    } == {
        "Sync of mirror failed today": 1,
        "Lease failed while closing": 1,
        "Run <*>": 1,
        "Job <*> Failed with disk error <*>": 1,
    }
