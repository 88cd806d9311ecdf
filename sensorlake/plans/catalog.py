"""Store catalog: landed web-store responses flattened into a current product table.

Bodies are parsed with ``from_json`` against declared schemas (ambiguous
scalars are read as text and cast), so parsing runs inside whole-stage code,
never in Python.  The current product is the latest successful appdetails
response of each app (ties to the larger response_id).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import sequence
from ..operators.sequence import global_row_number
from ..session import work_path
from ..sources.io import current_version, switch_version
from ..tables import read_table
from .readings import rank_rows

_DESC = T.ArrayType(T.StructType([T.StructField("id", T.StringType()), T.StructField("description", T.StringType())]))
APP_DATA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("appid", T.StringType()),
        T.StructField("is_free", T.BooleanType()),
        T.StructField(
            "price_overview",
            T.StructType(
                [
                    T.StructField("currency", T.StringType()),
                    T.StructField("initial", T.StringType()),
                    T.StructField("final", T.StringType()),
                    T.StructField("discount_percent", T.StringType()),
                ]
            ),
        ),
        T.StructField("metacritic", T.StructType([T.StructField("score", T.StringType())])),
        T.StructField("recommendations", T.StructType([T.StructField("total", T.StringType())])),
        T.StructField("dlc", T.ArrayType(T.StringType())),
        T.StructField("genres", _DESC),
        T.StructField("categories", _DESC),
        T.StructField(
            "release_date",
            T.StructType([T.StructField("coming_soon", T.BooleanType()), T.StructField("date", T.StringType())]),
        ),
        T.StructField("short_description", T.StringType()),
        T.StructField("header_image", T.StringType()),
        T.StructField("developers", T.ArrayType(T.StringType())),
        T.StructField("publishers", T.ArrayType(T.StringType())),
    ]
)
APPDETAILS = T.MapType(
    T.StringType(), T.StructType([T.StructField("success", T.BooleanType()), T.StructField("data", APP_DATA)])
)
PLAYERS = T.StructType(
    [
        T.StructField(
            "response",
            T.StructType([T.StructField("player_count", T.StringType()), T.StructField("result", T.StringType())]),
        )
    ]
)
SEARCH = T.StructType(
    [
        T.StructField("total", T.StringType()),
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("appid", T.StringType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("type", T.StringType()),
                        T.StructField("genre", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

PRODUCT_COLUMNS = (
    "app_id",
    "name",
    "type",
    "is_free",
    "currency",
    "price_initial",
    "price_final",
    "discount_percent",
    "on_sale",
    "metacritic_score",
    "dlc_count",
    "genres",
    "categories",
    "release_date",
    "short_description",
    "player_count",
)


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "store_responses")


def _parsable(body) -> F.Column:
    """True when the body is a JSON object (invalid JSON gives null keys)."""
    return F.json_object_keys(body).isNotNull()


def successful_details(resp: DataFrame) -> DataFrame:
    """Successful appdetails responses: status 200, parsable body, success true."""
    ok = resp.where(
        (F.col("endpoint") == "appdetails") & (F.col("http_status") == 200) & _parsable(F.col("body"))
    )
    parsed = ok.withColumn("_m", F.from_json("body", APPDETAILS))
    entry = F.coalesce(F.element_at("_m", F.col("app_id").cast("string")), F.try_element_at(F.map_values("_m"), F.lit(1)))
    return parsed.withColumn("_e", entry).where(F.col("_e.success") == F.lit(True))


def flatten_details(details: DataFrame) -> DataFrame:
    d = F.col("_e.data")
    price = d["price_overview"]
    discount = F.coalesce(price["discount_percent"].try_cast("int"), F.lit(0))
    return details.select(
        "app_id",
        "fetched_at",
        "response_id",
        F.coalesce(d["name"], F.lit("Unknown")).alias("name"),
        F.coalesce(d["type"], F.lit("game")).alias("type"),
        d["is_free"].alias("is_free"),
        F.coalesce(price["currency"], F.lit("USD")).alias("currency"),
        (F.coalesce(price["initial"].try_cast("double"), F.lit(0.0)) / 100.0).alias("price_initial"),
        (F.coalesce(price["final"].try_cast("double"), F.lit(0.0)) / 100.0).alias("price_final"),
        discount.alias("discount_percent"),
        (discount > 0).alias("on_sale"),
        d["metacritic"]["score"].try_cast("int").alias("metacritic_score"),
        F.coalesce(F.size(d["dlc"]), F.lit(0)).cast("int").alias("dlc_count"),
        F.coalesce(F.transform(d["genres"], lambda g: g["description"]), F.array().cast("array<string>")).alias("genres"),
        F.coalesce(F.transform(d["categories"], lambda g: g["description"]), F.array().cast("array<string>")).alias(
            "categories"
        ),
        F.coalesce(d["release_date"]["date"], F.lit("TBA")).alias("release_date"),
        F.substring(d["short_description"], 1, 200).alias("short_description"),
    )


def player_counts(resp: DataFrame) -> DataFrame:
    """Latest successful player count per app."""
    ok = resp.where((F.col("endpoint") == "players") & (F.col("http_status") == 200) & _parsable(F.col("body")))
    parsed = ok.withColumn("_p", F.from_json("body", PLAYERS)).withColumn(
        "player_count", F.col("_p.response.player_count").try_cast("bigint")
    )
    good = parsed.where(F.col("player_count").isNotNull())
    return good.groupBy("app_id").agg(
        F.max_by("player_count", F.struct("fetched_at", "response_id")).alias("player_count")
    )


def current_products(resp: DataFrame) -> DataFrame:
    """One current row per app: latest successful details plus latest player count."""
    flat = flatten_details(successful_details(resp))
    cols = [c for c in PRODUCT_COLUMNS if c not in ("app_id", "player_count")]
    latest = flat.groupBy("app_id").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "response_id")).alias("_p")
    )
    out = latest.select("app_id", "_p.*").join(player_counts(resp), "app_id", "left")
    return out.select(*PRODUCT_COLUMNS)


def products_of(spark: SparkSession, folder: str) -> DataFrame:
    return current_products(responses(spark, folder))


def catalog_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The product table as published together with its snapshots, rankings and totals."""
    return spark.read.parquet(f"{publish_catalog(spark, folder, work_path(spark, 'catalog'))['run']}/products")


def catalog_search(spark: SparkSession, folder: str, category: str = "game", text: str = "ex") -> DataFrame:
    products = products_of(spark, folder)
    cond = F.lit(True)
    if category != "all":
        cond = cond & (F.col("type") == category)
    if text:
        cond = cond & F.lower("name").contains(text.lower())
    return products.where(cond).select("app_id", "name", "type")


def products_by_genre(spark: SparkSession, folder: str, genres=("RPG", "Strategy")) -> DataFrame:
    wanted = F.array(*[F.lit(g) for g in genres])
    products = products_of(spark, folder)
    matched = F.sort_array(F.array_intersect("genres", wanted))
    return products.select("app_id", "name", matched.alias("matched")).where(F.size("matched") > 0)


def watchlist_products(spark: SparkSession, folder: str, watch=(10, 20, 30, 1000010, 999999990)) -> DataFrame:
    ids = spark.createDataFrame([(int(i),) for i in sorted(set(watch))], "app_id bigint")
    products = products_of(spark, folder).select("app_id", "name")
    out = ids.join(products, "app_id", "left")
    return out.select(
        "app_id",
        F.coalesce("name", F.concat(F.lit("App "), F.col("app_id").cast("string"))).alias("name"),
        F.col("name").isNotNull().alias("in_catalog"),
    )


def watch_list(spark: SparkSession, root: str) -> DataFrame:
    """The app_ids of the watch list stored at ``root``; none if it was never written."""
    version = current_version(spark, root)
    if version is None:
        return spark.createDataFrame([], "app_id bigint")
    return spark.read.parquet(version).where("watched_after").select("app_id")


def update_watch_list(spark: SparkSession, root: str, added: DataFrame, removed: DataFrame) -> DataFrame:
    """Add and remove app_ids in the watch list stored at ``root``, and report each id's state before and after.

    An id that is both added and removed ends up off the list.
    """
    sides = {"listed": watch_list(spark, root), "added": added, "removed": removed}
    marked = [ids.select("app_id", *[F.lit(side == name).alias(side) for side in sides]) for name, ids in sides.items()]
    flags = marked[0].unionByName(marked[1]).unionByName(marked[2]).groupBy("app_id").agg(*[F.max(side).alias(side) for side in sides])
    version = f"{root.rstrip('/')}/version-{uuid.uuid4().hex[:12]}"
    flags.select(
        "app_id", F.col("listed").alias("watched_before"), ((F.col("listed") | F.col("added")) & ~F.col("removed")).alias("watched_after")
    ).write.parquet(version)
    switch_version(spark, root, version)
    return spark.read.parquet(version)


def watchlist_update(
    spark: SparkSession, folder: str, watch=(10, 20, 30, 1000010, 999999990), removed=(20, 999999990, 5), category: str = "game"
) -> DataFrame:
    """Store ``watch`` as a watch list, then add all products of ``category`` and take ``removed`` off."""
    root = work_path(spark, "watch_list")
    start, off = (spark.createDataFrame([(int(i),) for i in ids], "app_id bigint") for ids in (watch, removed))
    update_watch_list(spark, root, start, start.limit(0))
    return update_watch_list(spark, root, catalog_search(spark, folder, category, "").select("app_id"), off)


def discount_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return discount_ranking_from(products_of(spark, folder))


def player_ranking(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return players_from(products_of(spark, folder), k)


def totals(products: DataFrame) -> DataFrame:
    on_sale = F.col("discount_percent") > 0
    return products.agg(
        F.count("*").alias("products"),
        F.count_if(on_sale).alias("on_sale"),
        F.coalesce(F.max(F.when(on_sale, F.col("discount_percent"))), F.lit(0)).cast("int").alias("best_discount"),
        F.min_by(F.when(on_sale, F.col("app_id")), F.struct(-F.col("discount_percent"), F.col("app_id"))).alias(
            "best_discount_app_id"
        ),
        F.count("player_count").alias("with_players"),
        F.coalesce(F.sum("player_count"), F.lit(0)).cast("bigint").alias("total_players"),
    )


def catalog_totals(spark: SparkSession, folder: str) -> DataFrame:
    return totals(products_of(spark, folder))


def search_items(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    resp = responses(spark, folder).where(
        (F.col("endpoint") == "search") & (F.col("http_status") == 200) & _parsable(F.col("body"))
    )
    parsed = resp.select("response_id", F.from_json("body", SEARCH).alias("_s"))
    items = parsed.select("response_id", F.posexplode(F.slice(F.col("_s.items"), 1, limit)).alias("position", "it"))
    out = items.select(
        "response_id",
        F.col("position").cast("int"),
        F.coalesce(F.col("it.id"), F.col("it.appid")).try_cast("bigint").alias("app_id"),
        F.col("it.name").alias("name"),
        F.coalesce(F.col("it.genre"), F.lit("Game")).alias("genre"),
    )
    return out.where(F.col("app_id").isNotNull() & F.col("name").isNotNull() & (F.col("name") != ""))


def publish_catalog(spark: SparkSession, folder: str, root: str, updated_at: int | None = None) -> dict:
    """Write the flat product table and replace the snapshot files.

    Each snapshot is a folder with a one-row ``header`` (update time in epoch
    seconds and record count) and its ``records`` as JSON lines, globally
    ordered across part files (no task gathers the whole catalog).  A run is
    written to a new folder and then pointed to by ``_current``; skipped
    responses (failed or unparsable) are counted in ``skipped``.
    """
    resp = responses(spark, folder)
    updated = int(updated_at if updated_at is not None else time.time())
    run = f"{root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    products = current_products(resp)
    products.write.mode("overwrite").parquet(f"{run}/products")
    products = spark.read.parquet(f"{run}/products")
    details = resp.where(F.col("endpoint") == "appdetails")
    skipped = details.count() - successful_details(details).count()
    spark.createDataFrame([(updated, skipped)], "updated_at bigint, responses bigint").coalesce(1).write.json(f"{run}/skipped")

    def envelope(df: DataFrame, order: str, name: str) -> None:
        df.orderBy(order).write.mode("overwrite").json(f"{run}/{name}/records")
        header = df.agg(F.lit(updated).alias("updated_at"), F.count("*").alias("count"))
        header.write.mode("overwrite").json(f"{run}/{name}/header")

    ranking = discount_ranking_from(products)
    players = players_from(products)
    envelope(products, "app_id", "latest_products")
    envelope(ranking, "rank", "discounts")
    envelope(players, "rank", "player_stats")
    totals(products).withColumn("updated_at", F.lit(updated)).write.mode("overwrite").json(f"{run}/totals")
    switch_version(spark, root, run)
    return {"run": run, "skipped_responses": skipped}


def discount_ranking_from(products: DataFrame) -> DataFrame:
    # Ranked over products on sale: bounded by the catalog, not by the response log.
    on_sale = products.where(F.col("discount_percent") > 0)
    return global_row_number(on_sale, [F.col("discount_percent").desc(), F.col("app_id").asc()]).select(
        "rank", "app_id", "name", "discount_percent", "price_initial", "price_final"
    )


def players_from(products: DataFrame, k: int = 10) -> DataFrame:
    with_players = products.where(F.col("player_count").isNotNull())
    order = [F.col("player_count").desc(), F.col("app_id")]
    return rank_rows(with_players.orderBy(*order).limit(k), order).select("rank", "app_id", "name", "player_count")


# --- history and publishing details ---------------------------------------------

PRICE = ["currency", "price_initial", "price_final", "discount_percent"]


def price_periods(prices: DataFrame, plan: sequence.Plan | None = None) -> DataFrame:
    """Periods of unbroken equal prices from polls (app_id, fetched_at, response_id and ``PRICE``).

    A price that returns later opens a new period.
    """
    starts = sequence.unchanged_spans(prices, PRICE, "app_id", ["fetched_at", "response_id"], plan)
    in_order = Window.partitionBy("app_id").orderBy("fetched_at", "response_id")
    return starts.select(
        "app_id",
        F.row_number().over(in_order).alias("period"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_order).alias("valid_to"),
        *PRICE,
        F.col("span_rows").alias("polls"),
    )


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Price history of every product, from its successful polls."""
    polls = flatten_details(successful_details(responses(spark, folder)))
    return price_periods(polls.select("app_id", "fetched_at", "response_id", *PRICE))


def product_details(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations, studios, artwork, release state, extra content and poll time of each current product."""
    d = F.col("_e.data")
    no_names = F.array().cast("array<string>")
    polls = successful_details(responses(spark, folder)).select(
        "app_id",
        F.struct("fetched_at", "response_id").alias("polled"),
        F.struct(
            F.coalesce(d["recommendations"]["total"].try_cast("bigint"), F.lit(0)).alias("total_recommendations"),
            F.coalesce(F.size(d["dlc"]) > 0, F.lit(False)).alias("has_dlc"),
            F.coalesce(d["release_date"]["coming_soon"], F.lit(False)).alias("is_coming_soon"),
            F.coalesce(d["header_image"], F.lit("")).alias("header_image"),
            F.coalesce(d["developers"], no_names).alias("developers"),
            F.coalesce(d["publishers"], no_names).alias("publishers"),
            F.col("fetched_at").alias("event_time"),
            F.unix_millis("fetched_at").alias("timestamp"),
        ).alias("details"),
    )
    return polls.groupBy("app_id").agg(F.max_by("details", "polled").alias("details")).select("app_id", "details.*")
