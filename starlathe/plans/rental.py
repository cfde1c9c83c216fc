"""Sales star and OLAP reports over the order tables, plus the star-benchmark
queries.

A sale is a line item joined to its part (the item), its order, the order's
customer and the customer's nation (the customer city).  Item filters reach
the part scan and cut the line items before the large join with orders;
Catalyst prunes every scan to the columns a report uses and AQE broadcasts
the dimensions that prove small at runtime.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.functions.time import date_key
from starlathe.operators.rows import top_k
from starlathe.sources.tables import Tables


#: The day on which the star is loaded, unless a caller names another.
LOAD_DATE = date(2000, 6, 15)


def sales(t: Tables) -> DataFrame:
    """Line items with order date, customer, customer city and item; broken links dropped."""
    li = t.lineitem.select("l_orderkey", "l_partkey", "l_suppkey", "l_extendedprice",
                           "l_discount", "l_quantity")
    o = t.orders.select("o_orderkey", "o_custkey", "o_orderdate")
    c = t.customer.select("c_custkey", "c_nationkey", "c_mktsegment")
    n = t.nation.select("n_nationkey", "n_name", "n_regionkey")
    p = t.part.select("p_partkey", "p_name", "p_brand", "p_type")
    # Items first: a report that filters on item attributes (rating, title)
    # has the filter pushed into the part scan, and the line items it drops
    # never reach the large join with orders.
    return (li.join(p, li["l_partkey"] == p["p_partkey"])
            .join(o, F.col("l_orderkey") == o["o_orderkey"])
            .join(c, F.col("o_custkey") == c["c_custkey"])
            .join(n, F.col("c_nationkey") == n["n_nationkey"]))


def _revenue() -> Column:
    return F.sum("l_extendedprice").alias("revenue")


def revenue_title_city_month(t: Tables) -> DataFrame:
    """Revenue per item title, customer city and month."""
    s = sales(t)
    return s.groupBy(F.col("p_name").alias("title"), F.col("n_name").alias("city"),
                     F.month("o_orderdate").alias("month")).agg(_revenue())


def revenue_title_city_month_star(fact: DataFrame, t: Tables) -> DataFrame:
    """The same totals read from the star: fact joined to its dimensions."""
    dims = rental_dimensions(t)
    f = fact.join(dims["customer"], "customer_key").join(dims["movie"], "movie_key") \
        .join(dims["date"].select("date_key", "month"), "date_key", "left")
    return f.groupBy("title", "city", "month").agg(F.sum("sales_amount").alias("revenue"))


def _grouping(by: str) -> Column:
    groupings = {"title": lambda: F.col("p_name"), "city": lambda: F.col("n_name"),
                 "month": lambda: F.month("o_orderdate").cast("string"),
                 "category": lambda: F.col("p_type")}
    if by not in groupings:
        raise ValueError(f"unknown grouping: {by}")
    return groupings[by]()


def top_revenue(t: Tables, by: str = "title", k: int = 10) -> DataFrame:
    """Top k groups by revenue; groups with NULL revenue last."""
    g = sales(t).groupBy(_grouping(by).alias("group_value")).agg(_revenue())
    return top_k(g, [F.col("revenue").desc_nulls_last(), F.col("group_value").asc()], k) \
        .select("rank", "group_value", "revenue").orderBy("rank")


def _cube_cells(s: DataFrame, *extra: Column) -> DataFrame:
    return s.groupBy(F.dayofmonth("o_orderdate").alias("day"), F.col("p_brand").alias("rating"),
                     *extra).agg(_revenue())


def olap_cube_base(t: Tables, k: int = 20) -> DataFrame:
    """The 20 largest (day of month, rating, city) revenue cells."""
    cells = _cube_cells(sales(t), F.col("n_name").alias("city"))
    return top_k(cells, [F.col("revenue").desc(), F.col("day").asc(), F.col("rating").asc(),
                         F.col("city").asc()], k) \
        .select("rank", "day", "rating", "city", "revenue").orderBy("rank")


def olap_slice(t: Tables, rating: str = "Brand#1") -> DataFrame:
    """Revenue by day and city for one rating."""
    s = sales(t).filter(F.col("p_brand") == rating)
    return s.groupBy(F.dayofmonth("o_orderdate").alias("day"), F.col("p_brand").alias("rating"),
                     F.col("n_name").alias("city")).agg(_revenue()) \
        .select("day", "rating", "city", "revenue")


def olap_dice(t: Tables, ratings: Sequence[str] = ("Brand#1", "Brand#2"),
              cities: Sequence[str] = ("NATION_1", "NATION_2", "NATION_3"),
              days: Sequence[int] = (1, 15, 30)) -> DataFrame:
    """Revenue per cell after restricting rating, city and day to given sets."""
    s = sales(t).filter(F.col("p_brand").isin(list(ratings)) & F.col("n_name").isin(list(cities))
                        & F.dayofmonth("o_orderdate").isin(list(days)))
    return _cube_cells(s, F.col("n_name").alias("city"))


def olap_roll_up(t: Tables) -> DataFrame:
    """Revenue by day, rating and country (the region of the customer's nation)."""
    s = sales(t).join(t.region.select("r_regionkey", "r_name"),
                      F.col("n_regionkey") == F.col("r_regionkey"))
    return _cube_cells(s, F.col("r_name").alias("country"))


def olap_drill_down(t: Tables) -> DataFrame:
    """Revenue by day, rating, city and customer segment."""
    return _cube_cells(sales(t), F.col("n_name").alias("city"),
                       F.col("c_mktsegment").alias("segment"))


def revenue_grouping_sets(t: Tables) -> DataFrame:
    """Total, per month, per country and per month-country revenue in one pass."""
    li = t.lineitem.select("l_orderkey", "l_extendedprice")
    o = t.orders.select("o_orderkey", "o_custkey", "o_orderdate")
    c = t.customer.select("c_custkey", "c_nationkey")
    n = t.nation.select("n_nationkey", "n_regionkey")
    r = t.region.select("r_regionkey", "r_name")
    s = (li.join(o, li["l_orderkey"] == o["o_orderkey"])
         .join(c, F.col("o_custkey") == c["c_custkey"])
         .join(n, F.col("c_nationkey") == n["n_nationkey"])
         .join(r, F.col("n_regionkey") == r["r_regionkey"])
         .select(F.month("o_orderdate").alias("month"), F.col("r_name").alias("country"),
                 "l_extendedprice"))
    sets = s.groupingSets([[], ["month"], ["country"], ["month", "country"]], "month", "country")
    gid = F.grouping_id("month", "country")
    return sets.agg(gid.alias("_gid"), _revenue()).select(
        F.when(F.col("_gid") == 3, "total").when(F.col("_gid") == 1, "month")
        .when(F.col("_gid") == 2, "country").otherwise("month_country").alias("set_name"),
        "month", "country", "revenue")


def revenue_cube(t: Tables) -> DataFrame:
    """Revenue for every subset of (title, store, month), with a grouping id."""
    li = t.lineitem.select("l_orderkey", "l_partkey", "l_suppkey", "l_extendedprice")
    o = t.orders.select("o_orderkey", "o_orderdate")
    p = t.part.select("p_partkey", "p_name")
    s = (li.join(o, li["l_orderkey"] == o["o_orderkey"])
         .join(p, F.col("l_partkey") == p["p_partkey"])
         .select(F.col("p_name").alias("title"), F.col("l_suppkey").alias("store"),
                 F.month("o_orderdate").alias("month"), "l_extendedprice"))
    # The cube repeats its input for every subset, so it gets sums instead of sale lines.
    cells = s.groupBy("title", "store", "month").agg(_revenue())
    return cells.cube("title", "store", "month").agg(
        F.grouping_id("title", "store", "month").cast("int").alias("grouping_id"),
        F.sum("revenue").alias("revenue")) \
        .select("grouping_id", "title", "store", "month", "revenue")


# ---------------------------------------------------------------- the star

def rental_dim_date(t: Tables) -> DataFrame:
    """Every distinct order day with key, calendar parts and weekend flag."""
    d = t.orders.select(F.to_date("o_orderdate").alias("date")).filter(
        F.col("date").isNotNull()).distinct()
    wd = F.weekday("date") + 1
    return d.select(date_key("date").alias("date_key"), "date", F.year("date").alias("year"),
                    F.quarter("date").alias("quarter"), F.month("date").alias("month"),
                    F.dayofmonth("date").alias("day"), F.weekofyear("date").alias("week"),
                    wd.alias("weekday"), (wd >= 6).alias("is_weekend"))


def rental_dim_customer(t: Tables, as_of: date = LOAD_DATE) -> DataFrame:
    """Customers with their city and country, valid from and until the load date
    ``as_of``; customers without a known city are dropped."""
    return (t.customer.join(t.nation, F.col("c_nationkey") == F.col("n_nationkey"))
            .join(t.region, F.col("n_regionkey") == F.col("r_regionkey"), "left")
            .select(F.col("c_custkey").alias("customer_key"),
                    F.col("c_custkey").alias("customer_id"), F.col("c_name").alias("name"),
                    F.col("n_name").alias("city"), F.col("r_name").alias("country"),
                    F.lit(as_of).alias("start_date"), F.lit(as_of).alias("end_date")))


def rental_dimensions(t: Tables, as_of: date = LOAD_DATE) -> dict[str, DataFrame]:
    """Customer, item (movie), store and date dimensions of the sales star."""
    movie = t.part.select(F.col("p_partkey").alias("movie_key"), F.col("p_name").alias("title"),
                          F.col("p_brand").alias("rating"), F.col("p_type").alias("category"))
    store = t.supplier.join(t.nation, F.col("s_nationkey") == F.col("n_nationkey"), "left") \
        .select(F.col("s_suppkey").alias("store_key"), F.col("s_name").alias("name"),
                F.col("n_name").alias("city"))
    return {"customer": rental_dim_customer(t, as_of), "movie": movie, "store": store, "date": rental_dim_date(t)}


def rental_star_fact(t: Tables) -> DataFrame:
    """One fact row per sale line with date, customer, item and store keys.

    Equal lines stay separate rows; each gets its own key.
    """
    li = t.lineitem.select("l_orderkey", "l_partkey", "l_suppkey", "l_extendedprice")
    o = t.orders.select("o_orderkey", "o_custkey", "o_orderdate")
    f = li.join(o, li["l_orderkey"] == o["o_orderkey"]).select(
        date_key("o_orderdate").alias("date_key"), F.col("o_custkey").alias("customer_key"),
        F.col("l_partkey").alias("movie_key"), F.col("l_suppkey").alias("store_key"),
        F.col("l_extendedprice").alias("sales_amount"), "l_orderkey")
    # Unique per row without a global sort: partition id in the high bits,
    # row position within the partition in the low bits.
    return f.withColumn("sales_key", F.monotonically_increasing_id()) \
        .select("sales_key", "date_key", "customer_key", "movie_key", "store_key", "sales_amount")


def rewards_report(t: Tables, as_of: date, min_count: int = 7,
                   min_amount: float = 20.00) -> DataFrame:
    """Customers strictly above both thresholds in the calendar month three
    months before ``as_of``."""
    if min_count <= 0 or min_amount <= 0:
        raise ValueError("reward thresholds must be positive")
    first = F.add_months(F.trunc(F.lit(as_of), "month"), -3)
    o = t.orders.filter((F.to_date("o_orderdate") >= first)
                        & (F.to_date("o_orderdate") < F.add_months(first, 1)))
    g = o.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("orders"),
                                   F.sum("o_totalprice").alias("amount")) \
        .filter((F.col("orders") > min_count) & (F.col("amount") > min_amount))
    c = t.customer.select("c_custkey", "c_name")
    return g.join(c, g["o_custkey"] == c["c_custkey"]) \
        .select("c_custkey", "c_name", "orders", "amount")


def sales_by_store(t: Tables) -> DataFrame:
    """Revenue per store labelled with the store's city."""
    li = t.lineitem.select("l_suppkey", "l_extendedprice")
    per = li.groupBy("l_suppkey").agg(_revenue())
    s = t.supplier.select("s_suppkey", "s_name", "s_nationkey")
    n = t.nation.select("n_nationkey", "n_name")
    return per.join(s, per["l_suppkey"] == s["s_suppkey"]) \
        .join(n, F.col("s_nationkey") == n["n_nationkey"]) \
        .select(F.col("s_suppkey").alias("store_id"),
                F.concat("s_name", F.lit(" ("), "n_name", F.lit(")")).alias("label"), "revenue")


def film_list(t: Tables, capitalise: bool = False) -> DataFrame:
    """Item list with category and the joined names of the stores that carry
    each item (its cast), sorted and separated by ', '; with ``capitalise``
    the names are title-cased."""
    from starlathe.functions.text import title_case
    pairs = t.lineitem.select("l_partkey", "l_suppkey").distinct()
    s = t.supplier.select("s_suppkey", "s_name")
    name = title_case("s_name") if capitalise else F.col("s_name")
    cast = pairs.join(s, pairs["l_suppkey"] == s["s_suppkey"]).groupBy("l_partkey").agg(
        F.array_join(F.array_sort(F.collect_list(name)), ", ").alias("actors"))
    p = t.part.select(F.col("p_partkey").alias("fid"), F.col("p_name").alias("title"),
                      F.col("p_type").alias("category"), F.col("p_retailprice").alias("price"),
                      F.col("p_size").alias("length"), F.col("p_brand").alias("rating"))
    return p.join(cast, p["fid"] == cast["l_partkey"], "left").drop("l_partkey")


def customer_balance(t: Tables, as_of: date, allowed_days: int = 30,
                     overdue_fee: float = 1.0) -> DataFrame:
    """Each customer's balance on ``as_of``: rental fees plus overdue charges
    minus payments.

    A rental is an order line (fee: its discounted price) taken on the
    order date and returned on the ship date; each whole day it is kept
    beyond ``allowed_days`` (up to ``as_of`` if not yet returned) costs
    ``overdue_fee``.  A payment is a fulfilled order's total.  Only events
    on or before ``as_of`` count; each side is summed per customer before
    the join.
    """
    cutoff = F.lit(as_of)
    o = t.orders.filter(F.to_date("o_orderdate") <= cutoff)
    li = t.lineitem.select("l_orderkey", "l_extendedprice", "l_discount", "l_shipdate")
    rentals = li.join(o.select("o_orderkey", "o_custkey", "o_orderdate"),
                      li["l_orderkey"] == o["o_orderkey"])
    back = F.least(F.coalesce(F.to_date("l_shipdate"), cutoff), cutoff)
    late = F.greatest(F.datediff(back, F.to_date("o_orderdate")) - allowed_days, F.lit(0))
    fees = rentals.groupBy("o_custkey").agg(
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("rental_fees"),
        F.sum(late * overdue_fee).alias("overdue_charges"))
    paid = o.filter(F.col("o_orderstatus") == "F").groupBy("o_custkey") \
        .agg(F.sum("o_totalprice").alias("payments"))
    c = t.customer.select("c_custkey", "c_name")
    out = c.join(fees, c["c_custkey"] == fees["o_custkey"], "left").drop("o_custkey") \
        .join(paid, c["c_custkey"] == paid["o_custkey"], "left").drop("o_custkey")
    z = F.lit(0.0)
    return out.select("c_custkey", "c_name",
                      F.coalesce("rental_fees", z).alias("rental_fees"),
                      F.coalesce("overdue_charges", z).alias("overdue_charges"),
                      F.coalesce("payments", z).alias("payments"),
                      (F.coalesce("rental_fees", z) + F.coalesce("overdue_charges", z)
                       - F.coalesce("payments", z)).alias("balance"))


def open_rentals(t: Tables, as_of: date) -> DataFrame:
    """Rentals (order lines) taken on or before ``as_of`` and not returned by
    then (ship date after ``as_of`` or unknown), with the renting customer."""
    cutoff = F.lit(as_of)
    o = t.orders.filter(F.to_date("o_orderdate") <= cutoff).select("o_orderkey", "o_custkey", "o_orderdate")
    li = t.lineitem.filter(F.col("l_shipdate").isNull() | (F.to_date("l_shipdate") > cutoff)) \
        .select("l_orderkey", "l_partkey", "l_suppkey")
    return li.join(o, li["l_orderkey"] == o["o_orderkey"])


def inventory_in_stock(t: Tables, as_of: date) -> DataFrame:
    """Every inventory copy (item at a store) with whether it is in stock on
    ``as_of``: in stock unless it has an unreturned rental."""
    inventory = t.lineitem.select(F.col("l_partkey").alias("item_id"),
                                  F.col("l_suppkey").alias("store_id")).distinct()
    out = open_rentals(t, as_of).select(F.col("l_partkey").alias("item_id"),
                                        F.col("l_suppkey").alias("store_id")).distinct() \
        .withColumn("_out", F.lit(True))
    return inventory.join(out, ["item_id", "store_id"], "left").select(
        "item_id", "store_id", F.col("_out").isNull().alias("in_stock"))


def inventory_holder(t: Tables, as_of: date) -> DataFrame:
    """For each inventory copy out on ``as_of``, the customer holding it: the
    one whose open rental started last (ties by customer key)."""
    r = open_rentals(t, as_of)
    return r.groupBy(F.col("l_partkey").alias("item_id"), F.col("l_suppkey").alias("store_id")) \
        .agg(F.max(F.struct("o_orderdate", "o_custkey")).alias("_h")) \
        .select("item_id", "store_id", F.col("_h.o_custkey").alias("customer_id"),
                F.col("_h.o_orderdate").alias("rented_at"))


#: The copies of an item at a store that are in stock, or that are not.
COPIES_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION film_copies (item BIGINT, store BIGINT, stocked BOOLEAN)
RETURNS TABLE (item_key BIGINT, store_key BIGINT)
RETURN SELECT c.item_id, c.store_id FROM film_inventory c WHERE c.item_id = item AND c.store_id = store AND c.in_stock = stocked"""


def register_film_copies(t: Tables, as_of: date) -> DataFrame:
    """Offer ``film_copies(item, store, stocked)`` as a table function in SQL, over the
    copies as they were on ``as_of``; returns all copies.

    A lateral join answers for many items at once and is planned as an ordinary join:
    ``SELECT f.* FROM wanted w, LATERAL film_copies(w.item, w.store, true) f``.
    """
    copies = inventory_in_stock(t, as_of).filter(F.col("item_id").isNotNull() & F.col("store_id").isNotNull())
    copies.createOrReplaceTempView("film_inventory")
    t.spark.sql(COPIES_FUNCTION)
    return copies


def film_stock(copies: DataFrame) -> DataFrame:
    """Copies of each item that are in stock and that are out."""
    return copies.groupBy(F.col("item_id").alias("item_key")).agg(
        F.count_if("in_stock").alias("in_stock"), F.count_if(~F.col("in_stock")).alias("not_in_stock"))


def party_directory(t: Tables, kind: str = "customer") -> DataFrame:
    """Customers (with an account note) or stores, with name and city and country."""
    n = t.nation.select("n_nationkey", "n_name", "n_regionkey")
    r = t.region.select("r_regionkey", "r_name")
    if kind == "customer":
        p = t.customer.select(F.col("c_custkey").alias("id"), F.col("c_name").alias("name"),
                              F.col("c_nationkey").alias("_n"),
                              F.when(F.col("c_acctbal") >= 0, "active").otherwise("in debt")
                              .alias("notes"))
    elif kind == "store":
        p = t.supplier.select(F.col("s_suppkey").alias("id"), F.col("s_name").alias("name"),
                              F.col("s_nationkey").alias("_n"), F.lit(None).cast("string").alias("notes"))
    else:
        raise ValueError(f"unknown kind: {kind}")
    return (p.join(n, p["_n"] == n["n_nationkey"], "left")
            .join(r, F.col("n_regionkey") == r["r_regionkey"], "left")
            .select("id", "name", F.col("n_name").alias("city"), F.col("r_name").alias("country"),
                    "notes"))


def actor_info(t: Tables) -> DataFrame:
    """Per store (cast member): its items grouped as ``category: title, title``
    lists, categories joined with '; '."""
    pairs = t.lineitem.select("l_suppkey", "l_partkey").distinct()
    p = t.part.select("p_partkey", "p_name", "p_type")
    per_cat = (pairs.join(p, pairs["l_partkey"] == p["p_partkey"])
               .groupBy("l_suppkey", "p_type")
               .agg(F.array_join(F.array_sort(F.collect_set("p_name")), ", ").alias("_titles")))
    lists = per_cat.groupBy("l_suppkey").agg(F.array_join(F.array_sort(F.collect_list(
        F.concat(F.coalesce("p_type", F.lit("")), F.lit(": "), "_titles"))), "; ").alias("film_info"))
    s = t.supplier.select("s_suppkey", "s_name")
    return s.join(lists, s["s_suppkey"] == lists["l_suppkey"], "left").select(
        F.col("s_suppkey").alias("actor_id"), F.col("s_name").alias("name"), "film_info")


def top_districts(t: Tables, k: int = 10) -> DataFrame:
    """Districts (customer nations) with the most customer addresses."""
    counts = t.customer.join(t.nation, F.col("c_nationkey") == F.col("n_nationkey")) \
        .groupBy(F.col("n_name").alias("district")).agg(F.count(F.lit(1)).alias("addresses"))
    return top_k(counts, [F.col("addresses").desc(), F.col("district").asc()], k) \
        .select("rank", "district", "addresses").orderBy("rank")


# ---------------------------------------------------------------- star benchmark

def _in_years(first_year: int, last_year: int) -> Column:
    """Orders of whole years, as a range of instants that the scan can skip by."""
    day = lambda year: F.lit(f"{year}-01-01").cast("timestamp_ntz")
    return (F.col("o_orderdate") >= day(first_year)) & (F.col("o_orderdate") < day(last_year + 1))


def _discount_pct(c: str = "l_discount") -> Column:
    return F.round(F.col(c) * 100, 0)


def ssb_discount_revenue(t: Tables, year: int = 1997) -> DataFrame:
    """Revenue from discounts for small-quantity, low-discount lines of one year."""
    li = t.lineitem.filter((_discount_pct() >= 1) & (_discount_pct() <= 3)
                           & (F.col("l_quantity") < 24))
    o = t.orders.filter(_in_years(year, year)).select("o_orderkey")
    return li.join(o, li["l_orderkey"] == o["o_orderkey"], "left_semi") \
        .agg(F.sum(F.col("l_extendedprice") * F.col("l_discount")).alias("revenue"))


def ssb_brand_revenue(t: Tables, category: str = "ECONOMY", region: str = "AMERICA") -> DataFrame:
    """Revenue by year and brand for one category sold by suppliers of one region."""
    li = t.lineitem.select("l_orderkey", "l_partkey", "l_suppkey", "l_extendedprice")
    o = t.orders.select("o_orderkey", "o_orderdate")
    p = t.part.filter(F.col("p_type") == category).select("p_partkey", "p_brand")
    r = t.region.filter(F.col("r_name") == region).select("r_regionkey")
    n = t.nation.select("n_nationkey", "n_regionkey").join(
        r, F.col("n_regionkey") == r["r_regionkey"], "left_semi")
    s = t.supplier.select("s_suppkey", "s_nationkey").join(
        n, F.col("s_nationkey") == n["n_nationkey"], "left_semi")
    # The few suppliers go to the lines, so only lines of the region are shuffled.
    j = (li.join(F.broadcast(s), li["l_suppkey"] == s["s_suppkey"], "left_semi")
         .join(p, F.col("l_partkey") == p["p_partkey"])
         .join(o, F.col("l_orderkey") == o["o_orderkey"]))
    return j.groupBy(F.year("o_orderdate").alias("year"), F.col("p_brand").alias("brand")) \
        .agg(_revenue())


def ssb_city_revenue(t: Tables, cities: Sequence[str] = ("NATION_1", "NATION_5"),
                     first_year: int = 1995, last_year: int = 1997) -> DataFrame:
    """Revenue by customer city, supplier city and year for chosen cities and years."""
    n = t.nation.filter(F.col("n_name").isin(list(cities))).select("n_nationkey", "n_name")
    c = t.customer.select("c_custkey", "c_nationkey").join(
        n.select(F.col("n_nationkey").alias("c_nationkey"),
                 F.col("n_name").alias("customer_city")), "c_nationkey")
    s = t.supplier.select("s_suppkey", "s_nationkey").join(
        n.select(F.col("n_nationkey").alias("s_nationkey"),
                 F.col("n_name").alias("supplier_city")), "s_nationkey")
    o = t.orders.filter(_in_years(first_year, last_year)) \
        .select("o_orderkey", "o_custkey", "o_orderdate")
    li = t.lineitem.select("l_orderkey", "l_suppkey", "l_extendedprice")
    # The few suppliers go to the lines, so only lines of the cities are shuffled.
    j = (li.join(F.broadcast(s), li["l_suppkey"] == s["s_suppkey"])
         .join(o, F.col("l_orderkey") == o["o_orderkey"])
         .join(c, F.col("o_custkey") == c["c_custkey"]))
    return j.groupBy("customer_city", "supplier_city", F.year("o_orderdate").alias("year")) \
        .agg(_revenue())


def ssb_colocated(t: Tables) -> DataFrame:
    """Discount revenue per order date through the item join."""
    li = t.lineitem.select("l_orderkey", "l_partkey", "l_extendedprice", "l_discount")
    o = t.orders.select("o_orderkey", "o_orderdate")
    p = t.part.select("p_partkey")
    j = li.join(p, li["l_partkey"] == p["p_partkey"], "left_semi") \
        .join(o, F.col("l_orderkey") == o["o_orderkey"])
    return j.groupBy(F.to_date("o_orderdate").alias("order_date")).agg(
        F.sum(F.col("l_extendedprice") * F.col("l_discount")).alias("revenue"))


# ---------------------------------------------------------------- jobs over a folder

def _job(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(Tables(spark, tables_dir))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = fn.__doc__
    return run


revenue_title_city_month_job = _job(revenue_title_city_month)
top_revenue_job = _job(top_revenue)
olap_cube_base_job = _job(olap_cube_base)
olap_slice_job = _job(olap_slice)
olap_dice_job = _job(olap_dice)
olap_roll_up_job = _job(olap_roll_up)
olap_drill_down_job = _job(olap_drill_down)
revenue_grouping_sets_job = _job(revenue_grouping_sets)
revenue_cube_job = _job(revenue_cube)
rental_dim_date_job = _job(rental_dim_date)
sales_by_store_job = _job(sales_by_store)
ssb_discount_revenue_job = _job(ssb_discount_revenue)
ssb_brand_revenue_job = _job(ssb_brand_revenue)
ssb_city_revenue_job = _job(ssb_city_revenue)
ssb_colocated_job = _job(ssb_colocated)
rental_dim_customer_job = _job(rental_dim_customer)


def rental_star(t: Tables, out_dir: str) -> DataFrame:
    """Write the sales fact with its date, customer, movie and store
    dimensions beside it; returns the stored fact."""
    from starlathe.sources.sinks import write_parquet
    for name, df in rental_dimensions(t).items():
        write_parquet(df, f"{out_dir}/dim_{name}")
    write_parquet(rental_star_fact(t), f"{out_dir}/fact_sales")
    return t.spark.read.parquet(f"{out_dir}/fact_sales")


def rental_star_fact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sales fact with its date, customer, movie and store dimensions beside it;
    returns the stored fact."""
    from starlathe.session import job_dir
    return rental_star(Tables(spark, tables_dir), job_dir(spark, "rental_star"))


film_list_job = _job(film_list)
party_directory_job = _job(party_directory)
actor_info_job = _job(actor_info)
top_districts_job = _job(top_districts)


def inventory_in_stock_job(spark: SparkSession, tables_dir: str,
                           as_of: date = LOAD_DATE) -> DataFrame:
    """Every inventory copy (item at a store) with whether it is in stock on ``as_of``: in
    stock unless it has an unreturned rental."""
    return inventory_in_stock(Tables(spark, tables_dir), as_of)


def film_stock_job(spark: SparkSession, tables_dir: str, as_of: date = LOAD_DATE) -> DataFrame:
    """For every item, how many of its copies are in stock and how many are out on ``as_of``;
    afterwards SQL can ask for single copies with ``film_copies``."""
    return film_stock(register_film_copies(Tables(spark, tables_dir), as_of))


def inventory_holder_job(spark: SparkSession, tables_dir: str,
                         as_of: date = LOAD_DATE) -> DataFrame:
    """For each inventory copy out on ``as_of``, the customer holding it: the one whose open
    rental started last (ties by customer key)."""
    return inventory_holder(Tables(spark, tables_dir), as_of)


def customer_balance_job(spark: SparkSession, tables_dir: str,
                         as_of: date = LOAD_DATE) -> DataFrame:
    """Each customer's balance on ``as_of``: rental fees plus overdue charges minus payments."""
    return customer_balance(Tables(spark, tables_dir), as_of)


def rewards_report_job(spark: SparkSession, tables_dir: str,
                       as_of: date = LOAD_DATE) -> DataFrame:
    """Customers strictly above both thresholds in the calendar month three months before
    ``as_of``."""
    return rewards_report(Tables(spark, tables_dir), as_of)


def revenue_title_city_month_star_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per title, city and month read back from the written star."""
    from starlathe.session import job_dir
    t = Tables(spark, tables_dir)
    return revenue_title_city_month_star(rental_star(t, job_dir(spark, "rental_star")), t)
