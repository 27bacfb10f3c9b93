"""The query catalog and the command line."""

from vidstar.__main__ import main
from vidstar.plans.catalog import all_queries


def test_catalog_names_every_query_once():
    queries = all_queries()
    assert len(queries) == 92
    assert {"view_per_video", "dim_video", "daily_channel_run", "build_star_schema",
            "read_api_pages", "reply_latency"} <= set(queries)
    assert "star_sources" not in queries and "build_star_schema_job" not in queries


def test_command_line_lists_queries(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == 92 and out[0].startswith("advance_checkpoint: ")


def test_command_line_rejects_unknown_query(capsys):
    assert main(["run", "no_such_query", "/nowhere"]) == 2
