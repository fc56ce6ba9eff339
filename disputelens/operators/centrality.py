"""How central each country is in the trade network of a year."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def _ranks(damping: float, tolerance: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def of_year(links: pd.DataFrame) -> pd.DataFrame:
        country, names = pd.factorize(links["iso3"])
        partner = names.get_indexer(links["partner"])
        start = (1 - damping) / len(names)
        # what every country passes on shrinks by the damping in each step, so
        # all that is still to come is known and the error bound is exact
        passed = np.full(len(names), start)
        rank = passed.copy()
        while passed.sum() * damping > tolerance * start * (1 - damping):
            passed = damping * np.bincount(partner, passed[country] * links["share"], len(names))
            rank += passed
        return pd.DataFrame(
            {"iso3": names, "year": links["year"].iloc[0], "n_partners": np.bincount(country), "centrality": rank}
        )

    return of_year


def trade_network_centrality(shares: DataFrame, damping: float = 0.85, tolerance: float = 1e-8) -> DataFrame:
    """PageRank of every country in each year's trade network, weighted by trade.

    ``shares`` is the output of ``trade_partner_shares``. A country hands its
    importance on to its partners by their shares in its trade. Countries
    without trade in a year are not in its network. Each value is within a
    relative error of ``tolerance``.

    Years are independent, so Spark spreads them over the cluster and each is
    solved in one task. A year has at most one row per two countries, whatever
    the number of trade reports.
    """
    links = shares.where("trade > 0").select("iso3", "partner", "year", "share")
    schema = "iso3 string, year int, n_partners long, centrality double"
    return links.groupBy("year").applyInPandas(_ranks(damping, tolerance), schema)
