"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file sits beside the module that implements the query
and holds the final ``SELECT``; it may read the shared CTEs ``landing_status``
and ``raw_rows`` (``sources/release_rows.sql``), ``facts``
(``operators/fact_rows.sql``) and the provider-scoring CTEs
(``operators/provider_scores.sql``, ``operators/rollup_scores.sql``). The landing tables are expected as relations
named ``release_files``, ``release_lines`` and ``org_successions``. These
statements are independent restatements used to test the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "waitwise"
_MACROS = ("functions", "exact_macros.sql")
_FRAGMENTS = (("sources", "release_rows.sql"), ("operators", "fact_rows.sql"),
              ("operators", "provider_scores.sql"))
# Extra shared CTEs some statements read: providers in the newest month, and scoring of
# whole providers (over facts or merger-adjusted rows) or of treatment functions.
_EXTRA = {
    "provider_latest": (("operators", "provider_month.sql"),),
    "high_risk_providers": (("operators", "provider_month.sql"),),
    "provider_risk_rollup": (("operators", "score_input_facts.sql"), ("operators", "rollup_scores.sql")),
    "adjusted_risk_scores": (("operators", "score_input_adjusted.sql"), ("operators", "rollup_scores.sql")),
    "specialty_risk_scores": (("operators", "score_input_specialties.sql"), ("operators", "rollup_scores.sql")),
}

# Query name -> package folder holding its reference statement.
REFERENCE_QUERIES = {
    "ingest_releases": "sources",
    "validate_headers": "sources",
    "rejected_files": "sources",
    "transform_releases": "operators",
    "parse_period": "operators",
    "clean_counts": "operators",
    "bad_period_rows": "operators",
    "row_filter_audit": "operators",
    "suppression_audit": "operators",
    "national_trend": "operators",
    "recovery_progress": "operators",
    "provider_trend": "operators",
    "provider_recovery_progress": "operators",
    "specialty_trend": "operators",
    "specialty_rank_history": "operators",
    "specialty_breakdown": "operators",
    "rtt_part_totals": "operators",
    "headline_kpis": "operators",
    "backlog_growth": "operators",
    "latest_snapshot": "operators",
    "risk_scores": "operators",
    "improvement_rate": "operators",
    "recovery_trajectory": "operators",
    "score_providers": "operators",
    "provider_latest": "operators",
    "high_risk_providers": "operators",
    "provider_risk_rollup": "operators",
    "adjusted_risk_scores": "operators",
    "merger_flags": "operators",
    "merger_adjusted_series": "operators",
    "adjusted_backlog_growth": "operators",
    "duplicate_key_audit": "operators",
    "series_gaps": "operators",
    "provider_name_variants": "operators",
    "late_releases": "operators",
    "release_calendar": "operators",
    "monthly_series": "operators",
    "monthly_rate_series": "operators",
    "provider_monthly_series": "operators",
    "future_frame": "operators",
    "resolve_successor_chains": "operators",
    "revision_diff": "operators",
    "parent_org_rollup": "operators",
    "specialty_risk_scores": "operators",
    "total_row_reconciliation": "operators",
}


def _read(folder: str, name: str) -> str:
    return resources.files(_PACKAGE).joinpath(folder, name).read_text(encoding="utf-8")


def reference_sql(query: str) -> str:
    """The full DuckDB statement (macros, shared CTEs, final select) for ``query``."""
    macros = _read(*_MACROS).strip()
    ctes = ",\n".join(_read(*f).strip() for f in _FRAGMENTS + _EXTRA.get(query, ()))
    final = _read(REFERENCE_QUERIES[query], f"{query}.sql").strip()
    return f"{macros}\nWITH {ctes}\n{final}\n"


def reference_queries() -> dict[str, str]:
    """Every query with a reference statement."""
    return {name: reference_sql(name) for name in REFERENCE_QUERIES}
