"""Symbol resolution against each exchange's market listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.symbols import USER_INPUT_QUOTE_ASSETS, insert_quote_separator
from chandlery.operators.picking import first_per_key


def resolve_symbols(raw_symbols: DataFrame, markets: DataFrame) -> DataFrame:
    """Add `symbol` and `matched_by` to rows that are unique by `exchange` and `raw_symbol`.

    The first rule that matches a market on the exchange applies: exact match ('listed'), match after inserting a slash
    before a known quote asset ('suffix'), or case-insensitive match on the native ID ('native_id'). Unmatched symbols
    keep their raw value ('unresolved'). All rules are evaluated in a single equi-join.
    """
    candidate_exprs = [
        _match_candidate("listed", "symbol", F.col("raw_symbol")),
        *[
            _match_candidate(
                "suffix", "symbol", insert_quote_separator("raw_symbol", quote)
            )
            for quote in USER_INPUT_QUOTE_ASSETS
        ],
        _match_candidate("native_id", "native_id", F.upper("raw_symbol")),
    ]
    candidates = (
        raw_symbols.select(
            "*", F.posexplode(F.array(*candidate_exprs)).alias("priority", "guess")
        )
        .select(*raw_symbols.columns, "priority", "guess.*")
        .where(F.col("spelling").isNotNull())
    )
    unpivoted_ids = F.stack(
        F.lit(2), F.lit("symbol"), "symbol", F.lit("native_id"), F.upper("native_id")
    )
    symbol_lookup = (
        markets.select("exchange", "symbol", unpivoted_ids.alias("kind", "spelling"))
        .groupBy("exchange", "kind", "spelling")
        .agg(F.min("symbol").alias("symbol"))
    )
    joined = candidates.join(symbol_lookup, ["exchange", "kind", "spelling"], "left")
    return first_per_key(
        joined, ["raw_symbol", "exchange"], [F.isnull("symbol"), "priority"]
    ).select(
        *raw_symbols.columns,
        F.coalesce("symbol", "raw_symbol").alias("symbol"),
        F.when(F.isnull("symbol"), "unresolved")
        .otherwise(F.col("rule"))
        .alias("matched_by"),
    )


def _match_candidate(rule: str, kind: str, lookup_value: Column) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(kind).alias("kind"),
        lookup_value.alias("spelling"),
    )
