"""The data lake: all tables stored under one root directory."""

from pyspark.sql import SparkSession

from chandlery.session import new_scratch_path
from chandlery.sources import layouts
from chandlery.sources.tables import StreamTable, Table


class Lake:
    """Catalog of the tables under `root`. Defaults to a new, empty lake in the session's shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root = (root or new_scratch_path(spark, "lake")).rstrip("/")

        self.bronze_klines = StreamTable(spark, root, layouts.BRONZE_KLINES)
        self.kline_archive = Table(spark, root, layouts.KLINE_ARCHIVE)
        self.trade_archive = Table(spark, root, layouts.TRADE_ARCHIVE)
        self.bronze_coins = Table(spark, root, layouts.BRONZE_COINS)

        self.silver_klines = StreamTable(spark, root, layouts.SILVER_KLINES)
        self.silver_coins = Table(spark, root, layouts.SILVER_COINS)
        self.silver_trades = StreamTable(spark, root, layouts.SILVER_TRADES)

        self.fact_candles = Table(spark, root, layouts.FACT_CANDLES)
        self.mart_volatility = Table(spark, root, layouts.MART_VOLATILITY)
        self.mart_market_regime = Table(spark, root, layouts.MART_MARKET_REGIME)
        self.mart_volume_profile = Table(spark, root, layouts.MART_VOLUME_PROFILE)
        self.dim_coin = Table(spark, root, layouts.DIM_COIN)
        self.dim_exchange = Table(spark, root, layouts.DIM_EXCHANGE)
        self.watchlists = Table(spark, root, layouts.WATCHLISTS)

        self.live_klines = StreamTable(spark, root, layouts.LIVE_KLINES)
        self.live_prices = StreamTable(spark, root, layouts.LIVE_PRICES)
        self.flush_log = StreamTable(spark, root, layouts.FLUSH_LOG)
        self.signals = StreamTable(spark, root, layouts.SIGNALS)
        self.exchange_closes = StreamTable(spark, root, layouts.EXCHANGE_CLOSES)
        self.divergences = StreamTable(spark, root, layouts.DIVERGENCES)
        self.silences = StreamTable(spark, root, layouts.SILENCES)
        self.trade_candles = StreamTable(spark, root, layouts.TRADE_CANDLES)
        self.large_trades = StreamTable(spark, root, layouts.LARGE_TRADES)
        self.activity_bursts = StreamTable(spark, root, layouts.ACTIVITY_BURSTS)
        self.letter_rates = StreamTable(spark, root, layouts.DEAD_LETTER_RATES)

        self.dead_letters = StreamTable(spark, root, layouts.DEAD_LETTERS)
        self.unrecovered_letters = Table(spark, root, layouts.UNRECOVERED_LETTERS)
        self.failed_fetches = Table(spark, root, layouts.FAILED_FETCHES)
        self.invalid_snapshots = Table(spark, root, layouts.INVALID_SNAPSHOTS)
        self.late_trades = StreamTable(spark, root, layouts.LATE_TRADES)

    @property
    def tables(self) -> dict[str, Table]:
        """All tables by name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }

    def create_tables(self) -> None:
        """Create any missing tables. Reading an empty table returns an empty DataFrame with the declared schema."""
        for table in self.tables.values():
            table.create()

    def create_views(self) -> None:
        """Register the current snapshot of each table as a temporary view of the same name."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)

    def held_for(self, table: StreamTable) -> StreamTable:
        """Return the quarantine table for batches that couldn't be written to `table`."""
        return StreamTable(self.spark, f"{self.root}/rejects/held", table.layout)

    def stream_folder(self, stream: str) -> str:
        """Return the directory for a stream's checkpoint and state."""
        return f"{self.root}/streams/{stream}"
