"""Trade by port, commodity and partner region together, which no file family reports.

One family has ports with commodities, one ports with regions, one regions with
commodities. Every port is fitted by itself: its flows add up to its commodities
as reported and to its regions' shares, and of all such flows they are the ones
nearest to how regions and commodities go together in the third family.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.operators.trends import safe_ratio
from portolan.sources.tables import store

BLOCK = ["file_year", "trade_type", "COUNTRY"]
TOLERANCE = 1e-5
ROUNDS = 2_000
# Weight of a region and commodity that the third family never shows together, against one that it shows on average.
UNSEEN = 0.1


def fit_flows(commodities: np.ndarray, regions: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Scale the rows and columns of ``seed`` in turn until they add up to ``commodities`` and ``regions``, which have one total.

    All entries of ``seed`` have to be positive; then there is exactly one solution of this form.
    """
    flows = seed
    for _ in range(ROUNDS):
        flows = flows * (commodities / flows.sum(axis=1))[:, None]
        found = flows.sum(axis=0)
        if (np.abs(found - regions) <= TOLERANCE * regions).all():
            break
        flows = flows * (regions / found)
    return flows


def region_shares(by_region: DataFrame, key: list[str]) -> DataFrame:
    """Each region's share of the value of its ``key`` group."""
    totals = by_region.groupBy(*key, "region").agg(F.sum("value").alias("value"))
    return totals.select(*key, "region", safe_ratio(F.col("value"), F.sum("value").over(Window.partitionBy(*key))).alias("share"))


def reconcile_breakdowns(tables: DataFrame) -> DataFrame:
    """Yearly value by port, commodity and partner region from the families' breakdown ``tables``.

    A port whose regions are not reported in a year gets the shares that its
    country's regions have in that year's trade by state; without these its
    region is NULL. Rows without a port, commodity, country, trade type or positive value are not
    fitted. Ports are fitted by themselves, each with at most as many cells as there are commodities times regions.
    """
    region = F.coalesce("CANPROV", "MEXSTATE")
    sums = store(tables.filter("value > 0").dropna(subset=["trade_type", "COUNTRY"]).groupBy(
        "family", *BLOCK, "DEPE", "COMMODITY2", region.alias("region")).agg(F.sum("value").alias("value")), "yearly-breakdowns")
    port = [*BLOCK, "DEPE"]
    goods = sums.filter("family = 3 and DEPE is not null and COMMODITY2 is not null").groupBy(*port, "COMMODITY2").agg(F.sum("value").alias("goods"))
    known = sums.filter("region is not null")
    own = region_shares(known.filter("family = 2 and DEPE is not null"), port)
    ports = goods.select(*port).distinct()
    others = ports.join(own, port, "left_anti").join(region_shares(known.filter("family = 1"), BLOCK), BLOCK, "left")
    shares = own.join(ports, port, "left_semi").unionByName(others.select(own.columns))
    together = known.filter("family = 1 and COMMODITY2 is not null").groupBy(*BLOCK, "region", "COMMODITY2").agg(F.sum("value").alias("seen"))
    cells = goods.join(shares, port).join(together, [*BLOCK, "region", "COMMODITY2"], "left")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([*port, "COMMODITY2", "region"], ignore_index=True)
        goods, share, seen = (rows[c].to_numpy(float, na_value=0.0) for c in ("goods", "share", "seen"))
        value = goods.copy()  # what stays for a port without regions
        own = rows[port]
        starts = np.flatnonzero(np.r_[True, (own.iloc[1:].to_numpy() != own.iloc[:-1].to_numpy()).any(axis=1)])
        commodity, without = rows["COMMODITY2"].to_numpy(), rows["region"].isna().to_numpy()
        for a, b in zip(starts, np.r_[starts[1:], len(rows)]):
            if not without[a]:
                wide = int(np.searchsorted(commodity[a:b], commodity[a], "right"))
                table = seen[a:b].reshape(-1, wide)
                wanted = goods[a:b:wide]
                value[a:b] = fit_flows(wanted, wanted.sum() * share[a:a + wide], table + UNSEEN * (table.mean() or 1.0)).ravel()
        return rows.assign(value=value)[columns]

    columns = [*port, "COMMODITY2", "region", "value"]
    # Some dozens of ports share a group, as each takes little time.
    return cells.groupBy(*BLOCK, F.pmod(F.xxhash64("DEPE"), F.lit(8)).alias("part")).applyInPandas(
        fit, "file_year int, trade_type int, COUNTRY int, DEPE string, COMMODITY2 int, region string, value double")
