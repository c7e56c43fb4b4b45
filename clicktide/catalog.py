"""Registry of the queries and streaming jobs exposed by the CLI."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clicktide import plans
from clicktide.streaming import (
    ads,
    items,
    live,
    logins,
    marketing,
    orders,
    pages,
    shopping,
    transport,
    visitors,
)
from clicktide.streaming.archive import BehaviorArchiveJob
from clicktide.streaming.job import StreamJob
from clicktide.streaming.ranking_sql import RankingSqlJob

Query = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, type[StreamJob]] = {
    "hot-items": items.HotItemsJob,
    "hot-items-sql": items.HotItemsSqlJob,
    "hot-items-on-close": items.HotItemsOnCloseJob,
    "ranking-sql": RankingSqlJob,
    "live-items": live.LiveItemsJob,
    "hot-pages": pages.HotPagesJob,
    "url-counts": pages.UrlCountsJob,
    "late-requests": pages.LateRequestsJob,
    "live-pages": live.LivePagesJob,
    "page-views": visitors.PageViewsJob,
    "unique-visitors": visitors.UniqueVisitorsJob,
    "bitmap-visitors": visitors.BitmapVisitorsJob,
    "category-counts": visitors.CategoryCountsJob,
    "marketing-by-channel": marketing.MarketingByChannelJob,
    "marketing-total": marketing.MarketingTotalJob,
    "ad-clicks-by-province": ads.AdClicksByProvinceJob,
    "click-blacklist": ads.ClickBlacklistJob,
    "billable-clicks": ads.BillableClicksJob,
    "ad-reach": ads.AdReachJob,
    "click-purchases": ads.ClickPurchaseJob,
    "login-fail-pairs": logins.LoginFailPairsJob,
    "login-fail-streaks": logins.LoginFailStreaksJob,
    "login-fail-sequence": logins.LoginFailSequenceJob,
    "login-fail-bursts": logins.LoginFailBurstsJob,
    "prompt-login-streaks": logins.PromptLoginStreaksJob,
    "order-pay-timeout": orders.OrderPayTimeoutJob,
    "order-state": orders.OrderStateJob,
    "visitor-sessions": shopping.VisitorSessionsJob,
    "abandoned-carts": shopping.AbandonedCartsJob,
    "ingest": transport.IngestJob,
    "publish-behavior": transport.PublishBehaviorJob,
    "land-messages": transport.LandMessagesJob,
    "dedupe-events": transport.DedupeEventsJob,
    "behavior-archive": BehaviorArchiveJob,
}


def query_functions() -> dict[str, Query]:
    """Discover the public functions in ``clicktide.plans`` whose first parameters are ``spark`` and ``data_dir``."""
    module_infos = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    modules = [
        importlib.import_module(module_info.name) for module_info in module_infos
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
