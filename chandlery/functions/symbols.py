"""Parsing and normalization of market symbols."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chandlery.functions import ColumnOrName, as_column

# Quote assets in match order, for WebSocket symbols and user-entered symbols respectively.
WEBSOCKET_QUOTE_ASSETS = ("USDT", "BUSD", "USDC", "BTC", "ETH", "BNB")
USER_INPUT_QUOTE_ASSETS = ("USDT", "BUSD", "USDC", "TUSD", "BTC", "ETH", "BNB", "USD")


def insert_quote_separator(symbol: ColumnOrName, quote: str) -> Column:
    """Insert a slash before the `quote` suffix of `symbol`, returning null if it lacks that suffix."""
    symbol = as_column(symbol)
    return F.when(
        symbol.endswith(quote),
        F.concat(F.left(symbol, F.length(symbol) - len(quote)), F.lit(f"/{quote}")),
    )


def from_socket_symbol(symbol: ColumnOrName) -> Column:
    """Normalize a WebSocket symbol ('abcusdt') to BASE/QUOTE; only uppercase it if it has no base or known quote."""
    return F.regexp_replace(
        F.upper(symbol), rf"(?s)(?<=.)({'|'.join(WEBSOCKET_QUOTE_ASSETS)})\z", "/$1"
    )


def base_ticker(symbol: ColumnOrName) -> Column:
    """Return the base asset: the part of the symbol before the first slash."""
    return F.substring_index(symbol, "/", 1)


def path_safe(symbol: ColumnOrName) -> Column:
    """Replace slashes with dashes so the symbol can be used as a single path segment."""
    return F.translate(symbol, "/", "-")
