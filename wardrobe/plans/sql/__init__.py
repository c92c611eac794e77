"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``NAME.sql`` file here is a full query over the tables registered as
views under their own names. The shared curation steps live in
``_curated.sql`` and ``_scored.sql`` and are spliced in where a file says
``{curated}``, ``{scored:N}`` (model N over the holdout) or
``{scored_all:N}`` (model N over every valid image); ``_checks.sql`` and
``_requests.sql`` hold the model checks and request handling.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def oracle_query(name: str) -> str:
    """Reference SQL of one query with the shared steps spliced in.

    ``{curated}`` is the curation; ``{scored:N}`` is the forward pass of
    saved model N over the holdout.
    """
    sql = _text(name).replace("{curated}", _text("_curated").strip())
    sql = sql.replace("{checks}", _text("_checks").strip()).replace("{requests}", _text("_requests").strip())
    for model_id in range(1, 10):
        scored = _text("_scored").strip().replace("{model_id}", str(model_id))
        sql = sql.replace("{scored:%d}" % model_id, scored.replace("{holdout_filter}", "WHERE split = 'test'"))
        sql = sql.replace("{scored_all:%d}" % model_id, scored.replace("{holdout_filter}", ""))
    return sql


# Outputs whose exact values often sit on a rounding tie at six decimals:
# hidden activations of a model with dyadic-fraction weights (such as
# 0.209765625) round either way under a 1e-16 difference in summation order.
TIE_PRONE = frozenset({"dense_hidden"})


def oracle_queries(include_tie_prone: bool = True) -> dict[str, str]:
    """Reference SQL by query name; ``include_tie_prone=False`` leaves out
    queries that can only be compared with a tolerance."""
    names = [p.stem for p in sorted(_HERE.glob("*.sql")) if not p.stem.startswith("_")]
    return {n: oracle_query(n) for n in names if include_tie_prone or n not in TIE_PRONE}
