"""The full load stores clean bars and their metrics, rounded for storage, under one id per ticker."""

import os

from tests.compare import assert_same_rows, duck
from tickforge.plans import bars, loads

LOADED_SQL = "WITH " + bars.BAR_METRICS_CTE + """
SELECT c.ticker, c.date,
       CAST(CAST(c.open AS VARCHAR) AS DECIMAL(10,2)), CAST(CAST(c.high AS VARCHAR) AS DECIMAL(10,2)),
       CAST(CAST(c.low AS VARCHAR) AS DECIMAL(10,2)), CAST(CAST(c.close AS VARCHAR) AS DECIMAL(10,2)),
       c.volume,
       TRY_CAST(CAST(m.daily_return AS VARCHAR) AS DECIMAL(10,4)),
       TRY_CAST(CAST(m.volatility AS VARCHAR) AS DECIMAL(10,4)),
       TRY_CAST(CAST(m.cumulative_return AS VARCHAR) AS DECIMAL(10,4))
FROM clean_bars c JOIN bar_metrics m USING (ticker, date)"""


def test_bar_load_matches_rounded_clean_bars(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    loaded = loads.bar_load(spark, tables)
    cols = ["ticker", "date", "open", "high", "low", "close", "volume", "daily_return",
            "volatility", "cumulative_return"]
    expected = duck(tables).execute(LOADED_SQL).fetchall()
    assert_same_rows(loaded.select(*cols).collect(), expected, cols, tol=0.0)
    ids = loaded.select("ticker", "stock_id").distinct()
    assert ids.count() == ids.select("ticker").distinct().count() == ids.select("stock_id").distinct().count()
