"""Identity resolution for duplicate customer registrations, which fragment loyalty metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lower,
    posexplode,
    regexp_replace,
    trim,
    when,
)

from tillwise.operators.components import connected_components
from tillwise.operators.joins import join_summary


def cluster_customer_identities(customers: DataFrame) -> DataFrame:
    """Cluster customers that are transitively connected by a shared tax id, phone or email.

    Each customer is linked only to the lowest customer id with the same value, so a hot key such
    as a shared switchboard number produces one edge per customer rather than one per pair.
    """
    normalized_email = when(col("email").contains("@"), lower(trim("email")))
    match_keys = posexplode(
        array(_extract_digits("tax_id"), _extract_digits("phone"), normalized_email)
    )
    identifiers = customers.select("id", match_keys.alias("kind", "value")).where(
        "value != ''"
    )
    shared_identifiers = (
        identifiers.groupBy("kind", "value")
        .agg(F.min("id").alias("first_holder"), count("*").alias("holders"))
        .where("holders > 1")
    )
    edges = join_summary(identifiers, shared_identifiers, ["kind", "value"]).select(
        "id", "first_holder"
    )
    clusters = connected_components(customers.select("id"), edges)
    return clusters.toDF("customer_id", "cluster_id", "cluster_size")


def _extract_digits(column: str) -> Column:
    return regexp_replace(column, "[^0-9]+", "")
