"""Identity resolution: find the customer ids that belong to the same customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import money_sum
from salesmart.functions.text import UNKNOWN
from salesmart.operators.broadcasts import sized_lookup
from salesmart.operators.components import find_component_roots
from salesmart.operators.joins import lookup_join
from salesmart.operators.similarity import find_similar_pairs
from salesmart.sales.enrichment import with_customer
from salesmart.storage.scratch import materialize

MIN_PHONE_DIGITS = 7


def build_identity_links(records: DataFrame) -> DataFrame:
    """Map each non-root ``customer_id`` to its ``identity_id``, the smallest id in its cluster.

    Ids that share an email or phone are linked to the smallest of them rather than pairwise, so an
    email shared by n ids produces n - 1 links.
    """
    digits = F.regexp_replace("phone", "[^0-9]+", "")
    is_valid_phone = (F.length(digits) >= MIN_PHONE_DIGITS) & (
        F.ltrim(digits, digits[1:1]) != ""
    )
    # An email contains an '@' and a phone does not, so the two never collide as join keys.
    contact_keys = F.array(
        F.when(F.col("email_quality_flag") == "VALID", F.col("email")),
        F.when(is_valid_phone, digits),
    )
    contacts = records.filter("customer_id <> ''").select(
        "customer_id", F.explode(contact_keys)
    )
    contacts = materialize(
        contacts.toDF("customer_id", "contact").dropna().distinct(), "contacts"
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(
            F.min("customer_id").alias("anchor"), F.max("customer_id").alias("greatest")
        )
        .filter("anchor < greatest")
    )
    edges = lookup_join(contacts, shared_contacts, "contact", "inner").select(
        "customer_id", "anchor"
    )
    return find_component_roots(edges).toDF("customer_id", "identity_id")


def with_identity_id(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``identity_id``, defaulting to ``customer_id`` for unlinked ids."""
    joined = lookup_join(df, sized_lookup(links, stored=True), "customer_id")
    return joined.withColumn("identity_id", F.coalesce("identity_id", "customer_id"))


def build_identity_clusters(records: DataFrame) -> DataFrame:
    """Return every customer id with its identity id and cluster size."""
    links = build_identity_links(records)
    link_counts = links.groupBy("identity_id").agg(F.count("*").alias("others"))
    ids = records.filter("customer_id <> ''").select("customer_id").distinct()
    return lookup_join(with_identity_id(ids, links), link_counts, "identity_id").select(
        "customer_id",
        "identity_id",
        (F.zeroifnull("others") + 1).alias("identity_size"),
    )


def compute_identity_profit(
    lines: DataFrame, links: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate orders and profit per identity, using the customer name of its smallest id."""
    totals = (
        with_identity_id(lines, links)
        .groupBy("identity_id")
        .agg(
            F.count_distinct("customer_id").alias("buying_ids"),
            F.count_distinct("order_id").alias("order_count"),
            F.count("*").alias("line_count"),
            money_sum("profit").alias("total_profit"),
        )
    )
    enriched = with_customer(
        totals.withColumn("customer_id", F.col("identity_id")), customers
    )
    return enriched.select("identity_id", "customer_name", *totals.columns[1:])


def find_fuzzy_customer_matches(customers: DataFrame) -> DataFrame:
    """Find customer pairs with the same postal code and names within an edit distance of two."""
    named_customers = customers.filter(F.col("customer_name") != UNKNOWN)
    candidates = named_customers.filter("customer_id <> '' AND postal_code <> ''")
    names = candidates.select("customer_id", "postal_code", F.lower("customer_name"))
    pairs = find_similar_pairs(names.toDF("id", "block", "text"))
    return pairs.toDF("customer_id_a", "customer_id_b", "postal_code", "name_distance")
