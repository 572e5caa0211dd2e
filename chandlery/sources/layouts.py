"""Schemas, partitioning and keys of every table in the lake."""

from chandlery.functions.candles import MARKET_KEY, SERIES_KEY
from chandlery.functions.times import DAY, MAX_EPOCH_MS, HOUR
from chandlery.sources.landing import SCHEMAS
from chandlery.sources.tables import Layout

_MARKET_DDL = "exchange string, symbol string"
_OHLCV_DDL = "open_price double, high_price double, low_price double, close_price double, volume double"
_CANDLE_DDL = f"""
    {_MARKET_DDL}, timeframe string, open_time timestamp_ntz, close_time timestamp_ntz, {_OHLCV_DDL},
    quote_volume double, trade_count int"""
_CANDLE_KEY = (*SERIES_KEY, "open_time")


def month_key_sql(time_col: str) -> str:
    """Return a SQL expression that formats a date or timestamp column as 'yyyyMM'."""
    return f"lpad(CAST(year({time_col}) * 100 + month({time_col}) AS string), 6, '0')"


def _by_month(time_col: str) -> dict[str, str]:
    return {"month_key": month_key_sql(time_col)}


def _by_date(time_col: str) -> dict[str, str]:
    return {"partition_date": f"CAST({time_col} AS date)"}


_EPOCH_DAY = (
    f"floor(least(greatest(open_time, {-MAX_EPOCH_MS}), {MAX_EPOCH_MS}) / {DAY})"
)
_BY_EPOCH_DATE = {"partition_date": f"date_from_unix_date(CAST({_EPOCH_DAY} AS int))"}
_BY_PROVIDER_AND_DATE = {
    "provider_key": "regexp_replace(provider, '[^A-Za-z0-9_-]|^$', '-')",
    "snapshot_date": "snapshot_date",
}
# Small tables have a single partition, which gives them the same staged overwrite as the large ones.
_SINGLE_PARTITION = {"edition": "'current'"}

# Bronze: raw ingested data, with all versions retained.

BRONZE_KLINES = Layout(
    "bronze/klines",
    f"{SCHEMAS['bronze_klines']}, record_id bigint, partition_date date",
    _BY_EPOCH_DATE,
    key=(*_CANDLE_KEY, "ingested_at", "record_id"),
)
# The archive retains duplicate candles. It isn't clustered, as range partitioning can't split rows with the same key.
KLINE_ARCHIVE = Layout(
    "bronze/kline_archive",
    f"{SCHEMAS['bronze_klines']}, partition_date date",
    _BY_EPOCH_DATE,
    key=_CANDLE_KEY,
)
TRADE_ARCHIVE = Layout(
    "bronze/trade_archive",
    f"{SCHEMAS['bronze_trades']}, partition_date date",
    _by_date("ingested_at"),
    key=(*MARKET_KEY, "trade_time", "trade_id"),
)
BRONZE_COINS = Layout(
    "bronze/coins",
    """snapshot_id bigint, provider string, coin_id string, symbol string, coin_name string, payload string,
    ingested_at timestamp_ntz, provider_key string, snapshot_date date""",
    _BY_PROVIDER_AND_DATE,
    key=("provider", "snapshot_date", "snapshot_id"),
)

# Silver: typed, deduplicated rows.

# Ties on ingestion time are broken by origin, alphabetically: 'archive' < 'backfill' < 'replay' < 'stream'. Ties
# between rows of the landed log are broken by value, so the result doesn't depend on file layout or arrival order.
_LANDED_VALUES = """IF(origin = 'archive',
    struct(open_price, high_price, low_price, close_price, volume, close_time, quote_volume, trade_count), NULL)"""
SILVER_KLINES = Layout(
    "silver/klines",
    f"{_CANDLE_DDL}, ingested_at timestamp_ntz, open_ms bigint, origin string, record_id bigint, partition_date date",
    _by_date("open_time"),
    key=_CANDLE_KEY,
    version=("ingested_at", "origin", _LANDED_VALUES),
    sequence="record_id",
    clustered=True,
)
SILVER_COINS = Layout(
    "silver/coins",
    """provider string, coin_id string, symbol string, coin_name string, market_cap_rank int, category string,
    ingested_at timestamp_ntz, snapshot_id bigint, provider_key string, snapshot_date date""",
    _BY_PROVIDER_AND_DATE,
    key=("provider", "snapshot_date", "coin_id"),
    version=("ingested_at", "snapshot_id"),
)
SILVER_TRADES = Layout(
    "silver/trades",
    f"""{_MARKET_DDL}, trade_id string, trade_time timestamp_ntz, price double, quantity double, is_buyer_maker int,
    ingested_at timestamp_ntz, trade_date date""",
    {"trade_date": "CAST(trade_time AS date)"},
    key=(*MARKET_KEY, "trade_time", "trade_id"),
)

# Gold: models for research and dashboards.

FACT_CANDLES = Layout(
    "gold/fact_candles",
    f"""{_CANDLE_DDL}, price_change double, price_change_pct double, candle_range double, is_bullish int,
    partition_date date, month_key string""",
    _by_month("partition_date"),
    key=_CANDLE_KEY,
    clustered=True,
)
MART_VOLATILITY = Layout(
    "gold/mart_volatility",
    f"""{_MARKET_DDL}, timeframe string, window_start timestamp_ntz, window_end timestamp_ntz, realized_vol_7d double,
    realized_vol_30d double, avg_true_range double,
    open_ms bigint, last_ms bigint, high_price double, low_price double, close_price double, month_key string""",
    _by_month("window_start"),
    key=(*MARKET_KEY, "window_start"),
)
MART_MARKET_REGIME = Layout(
    "gold/mart_market_regime",
    f"""{_MARKET_DDL}, trade_date timestamp_ntz, day_open double, day_high double, day_low double, day_close double,
    day_volume double, log_return double, realized_vol_7d double, realized_vol_30d double, atr_14 double,
    regime string, computed_at timestamp_ntz, month_key string""",
    _by_month("trade_date"),
    key=(*MARKET_KEY, "trade_date"),
    version=("computed_at",),
)
MART_VOLUME_PROFILE = Layout(
    "gold/mart_volume_profile",
    f"""{_MARKET_DDL}, timeframe string, period_start timestamp_ntz, total_volume double, avg_volume double,
    volume_zscore double, is_volume_spike int, month_key string""",
    _by_month("period_start"),
    key=(*MARKET_KEY, "period_start"),
)
DIM_COIN = Layout(
    "gold/dim_coin",
    """coin_id string, symbol string, coin_name string, market_cap_rank int, category string, updated_at date,
    edition string""",
    _SINGLE_PARTITION,
    key=("coin_id",),
)
DIM_EXCHANGE = Layout(
    "gold/dim_exchange",
    f"{SCHEMAS['exchanges']}, market_count bigint, active_count bigint, edition string",
    _SINGLE_PARTITION,
    key=("exchange_id",),
)
WATCHLISTS = Layout(
    "gold/watchlists",
    f"""watchlist string, {_MARKET_DDL}, coin_id string, reason string, score double, listed_since timestamp_ntz,
    refreshed_at timestamp_ntz, edition string""",
    _SINGLE_PARTITION,
    key=("watchlist", *MARKET_KEY),
)

# Live: tables maintained by the streaming jobs. A row with `is_active` false retracts an earlier signal.

LIVE_KLINES = Layout(
    "live/klines",
    f"{_CANDLE_DDL}, is_closed int, updated_at timestamp_ntz, record_id bigint, partition_date date",
    _by_date("open_time"),
    key=_CANDLE_KEY,
    version=("record_id",),
)
LIVE_PRICES = Layout(
    "live/prices",
    f"{_CANDLE_DDL}, is_closed int, updated_at timestamp_ntz, record_id bigint, edition string",
    _SINGLE_PARTITION,
    key=MARKET_KEY,
    version=("open_time", "record_id"),
)
FLUSH_LOG = Layout(
    "live/flush_log",
    """batch_no bigint, flush_no bigint, first_record_id bigint, last_record_id bigint, last_published_at timestamp_ntz,
    updates bigint, closed_candles bigint, signals bigint, is_stored boolean, month_key string""",
    _by_month("last_published_at"),
    key=("batch_no", "flush_no"),
)
SIGNALS = Layout(
    "live/signals",
    f"""{_MARKET_DDL}, open_time timestamp_ntz, signal_type string, signal_value double, threshold double,
    description string, detected_at timestamp_ntz, month_key string""",
    _by_month("detected_at"),
    key=(*MARKET_KEY, "signal_type", "open_time"),
)
EXCHANGE_CLOSES = Layout(
    "live/exchange_closes",
    f"{_MARKET_DDL}, open_ms bigint, close_price double, record_id bigint, epoch_hour bigint",
    {"epoch_hour": f"floor(open_ms / {HOUR})"},
    key=(*MARKET_KEY, "open_ms"),
    version=("record_id",),
)
DIVERGENCES = Layout(
    "live/divergences",
    """symbol string, open_time timestamp_ntz, exchange_count bigint, low_exchange string, low_close double,
    high_exchange string, high_close double, spread_pct double, is_active boolean, batch_no bigint, month_key string""",
    _by_month("open_time"),
    key=("symbol", "open_time"),
    version=("batch_no",),
)
SILENCES = Layout(
    "live/silences",
    f"""{_MARKET_DDL}, silent_from timestamp_ntz, resumed_at timestamp_ntz, lag_seconds double, is_active boolean,
    batch_no bigint, month_key string""",
    _by_month("silent_from"),
    key=(*MARKET_KEY, "silent_from"),
    version=("batch_no",),
)
TRADE_CANDLES = Layout(
    "live/trade_candles",
    f"{_MARKET_DDL}, open_time timestamp_ntz, {_OHLCV_DDL}, quote_volume double, trade_count bigint, partition_date date",
    _by_date("open_time"),
    key=(*MARKET_KEY, "open_time"),
    version=("trade_count",),
)
LARGE_TRADES = Layout(
    "live/large_trades",
    f"""{_MARKET_DDL}, trade_id string, trade_time timestamp_ntz, price double, quantity double, avg_quantity double,
    zscore double, month_key string""",
    _by_month("trade_time"),
    key=(*MARKET_KEY, "trade_time", "trade_id"),
)
ACTIVITY_BURSTS = Layout(
    "live/activity_bursts",
    f"""{_MARKET_DDL}, minute_start timestamp_ntz, trade_count bigint, prior_count bigint, rate_ratio double,
    is_active boolean, batch_no bigint, month_key string""",
    _by_month("minute_start"),
    key=(*MARKET_KEY, "minute_start"),
    version=("batch_no",),
)
DEAD_LETTER_RATES = Layout(
    "live/letter_rates",
    """topic string, reason string, hour_start timestamp_ntz, letter_count bigint, first_at timestamp_ntz,
    last_at timestamp_ntz, month_key string""",
    _by_month("hour_start"),
    key=("topic", "reason", "hour_start"),
    version=("letter_count",),
)

# Rejects: input that couldn't be processed, kept for inspection and replay.

_BY_DEAD_LETTER_MONTH = {
    "month_key": f"coalesce({month_key_sql('try_cast(left(ts_utc, 10) AS date)')}, 'unknown')"
}

DEAD_LETTERS = Layout(
    "rejects/dead_letters",
    f"{SCHEMAS['dead_letters']}, month_key string",
    _BY_DEAD_LETTER_MONTH,
    key=("reason", "ts_utc"),
)
UNRECOVERED_LETTERS = Layout(
    "rejects/unrecovered_letters",
    f"{SCHEMAS['dead_letters']}, month_key string",
    _BY_DEAD_LETTER_MONTH,
    key=("topic", "reason", "ts_utc", "letter_id"),
)
FAILED_FETCHES = Layout(
    "rejects/failed_fetches",
    """exchange string, raw_symbol string, timeframe string, run_at timestamp_ntz, page_count bigint,
    failed_pages bigint, error_text string, month_key string""",
    _by_month("run_at"),
    key=("exchange", "raw_symbol", "timeframe", "run_at"),
)
INVALID_SNAPSHOTS = Layout(
    "rejects/invalid_snapshots",
    f"{SCHEMAS['coin_snapshots']}, problem string, month_key string",
    _by_month("snapshot_date"),
    key=("snapshot_date", "snapshot_id"),
)
LATE_TRADES = Layout(
    "rejects/late_trades",
    f"{SCHEMAS['bronze_trades']}, partition_date date",
    _by_date("ingested_at"),
    key=(*MARKET_KEY, "trade_time", "trade_id"),
)
