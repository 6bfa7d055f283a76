from datetime import date

import pytest

from signalflow.sources.tables import read_table
from signalflow.weblogs.agents import AgentRules
from signalflow.weblogs.dashboards import visitor_breakdown
from signalflow.weblogs.parsing import validate_lines, parse_access_logs
from signalflow.weblogs.visitors import (
    summarize_visitors,
    visitors_between,
    visitors_by_day,
)
from tests.samples import AGENT_RULES, make_log_line
from tests.support import add_parquet_file, make_df, sorted_rows, utc

EVENTS_SCHEMA = "event_id long, message string"


def test_parses_all_log_line_formats(spark):
    request = '"GET /a b HTTP/1.1" 200'
    common_fields = ("GET", "/a b", "1.1", 200)
    cases = {
        f"{request} 12x trailing": (*common_fields, 12, None, None),
        f'{request} - "" "-" more\nand more': (*common_fields, None, "", "-"),
        f'{request} 0 "r" "cut off': (*common_fields, 0, "r", None),
        f'{request} 0 "r"x" "agent"': (*common_fields, 0, "r", None),
        '"GET  HTTP/2" 404 1 "$1\\" "é"': ("GET", "", "2", 404, 1, "$1\\", "é"),
        '"-" 408 - "r" "agent"': (None, None, None, 408, None, None, None),
    }
    lines = [make_log_line(rest=suffix) for suffix in cases]
    parsed_rows = sorted_rows(
        parse_access_logs(make_df(spark, EVENTS_SCHEMA, enumerate(lines)))
    )
    assert [row[4:] for row in parsed_rows] == list(cases.values())
    assert {row[1:4] for row in parsed_rows} == {
        ("192.0.2.1", "-", utc("2024-03-07 14:05:01"))
    }


def test_invalid_lines_get_rejection_reason(spark):
    # Synthetic data: deliberately malformed log lines.
    cases = {
        make_log_line(time="30/Feb/2024:09:05:01 +0000"): "impossible_time",
        make_log_line(rest=f'"GET / HTTP/1.1" 200 {2**63}'): "bytes_overflow",
        make_log_line(rest='"GET /\n HTTP/1.1" 200 5'): "no_match",
        make_log_line(rest='"-" 408 5'): "no_match",
        " " + make_log_line(): "no_match",
        "junk\n" + make_log_line(): "no_match",
        "": "no_match",
        None: "no_match",
    }
    validated_df = validate_lines(make_df(spark, EVENTS_SCHEMA, enumerate(cases)))
    assert dict(sorted_rows(validated_df.select("message", "reason"))) == cases


@pytest.mark.parametrize("max_inline", [100, 1])
def test_applies_lowest_numbered_matching_rule_regardless_of_inline_limit(
    spark, max_inline
):
    cases = {
        "Lark/4.1 (Fern 012) Lark Mini/7": ("Lark Mini", "7", "Fern", "012"),
        "Lark/x Lark/5": ("Lark", None, "Other", None),
        "lark/5 xy": ("Other", None, "Other", None),
        "ax.": ("Dotted", None, "Other", None),
        "": ("Other", None, "Other", None),
        None: (None, None, None, None),
    }
    rules = AgentRules.build(make_df(spark, "agent_rules", AGENT_RULES), max_inline)
    classified_rows = sorted_rows(
        rules.classify(make_df(spark, "agent string", zip([*cases, *cases])))
    )
    assert len(classified_rows) == 2 * len(cases)
    assert {row[0]: row[1:] for row in classified_rows} == cases


@pytest.mark.parametrize("max_inline", [100, 0])
def test_empty_marker_matches_every_user_agent(spark, max_inline):
    rules = AgentRules.build(
        make_df(spark, "agent_rules", [(1, "browser", "", "Any")]), max_inline
    )
    classified_df = rules.classify(make_df(spark, "agent string", [("",), ("x",)]))
    assert sorted_rows(classified_df.select("browser")) == [("Any",)] * 2


def test_family_total_deduplicates_visitors_across_versions(spark):
    schema = """
        remote_ip string, browser string, browser_major string, os_name string, os_major string
    """
    visits = [
        (ip, "Lark", major, "Other")
        for ip, major in (("a", "1"), ("a", "2"), ("b", None))
    ]
    assert sorted_rows(
        visitor_breakdown(make_df(spark, schema, [*visits, *visits, ("c",)]))
    ) == [
        ("browser", "Lark", "1", 1, 1, 2, 1),
        ("browser", "Lark", "2", 1, 2, 2, 1),
        ("os", "Other", None, 1, None, 2, None),
    ]


def test_daily_summaries_roll_up_over_any_date_range(spark, tmp_path):
    visits = [("a", "01"), ("b", "01"), ("a", "02"), ("a", "02"), ("c", "09")]
    lines = [make_log_line(ip, f"{day}/Mar/2024:00:00:00 +0000") for ip, day in visits]
    summary_path = str(tmp_path / "summaries")
    summarize_visitors(
        spark,
        add_parquet_file(tmp_path / "logs", EVENTS_SCHEMA, enumerate(lines)),
        summary_path,
    )

    def query_range(start_day, end_day):
        return sorted_rows(
            visitors_between(
                spark, summary_path, date(2024, 3, start_day), date(2024, 3, end_day)
            )
        )

    assert (query_range(1, 2), query_range(1, 31), query_range(3, 8)) == (
        [(4, 2)],
        [(5, 3)],
        [(0, 0)],
    )

    late_path = add_parquet_file(
        tmp_path / "late",
        EVENTS_SCHEMA,
        [(8, lines[0]), (9, lines[0].replace("a", "d", 1))],
    )
    for _ in range(2):
        summarize_visitors(spark, late_path, summary_path)
    assert query_range(1, 1) == [(4, 3)]
    assert sorted_rows(visitors_by_day(read_table(spark, summary_path)))[0] == (
        date(2024, 3, 1),
        4,
        3,
        3,
    )
