"""Registrations of one person under several ids, found despite typing errors.

Two registrations belong together if they share an email, phone number or address and their names differ
by at most one character. The different names of each contact are compared with one another where they are few.
Where very many people share a contact, each name is entered under keys that only names at most one
character apart share, so a group of any size is linked by one row per name and key:

* the name without its i-th character, its length and i: names that differ in that character alone;
* the whole name, under which names with one character more are entered too. Those count only if someone
  has exactly that name, as they may be two characters apart from one another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchmart.operators.components import connected_components
from batchmart.session import checkpointed


CONTACT = ["contact_1", "contact_2"]  # two hashes of a contact's kind and text


def ascii_lower(text: Column | str) -> Column:
    """A-Z as a-z; other letters stay."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def same_persons(registrations: DataFrame, id_col: str, name: Column, contacts: Sequence[Column], few: int = 16) -> DataFrame:
    """(``id_col``, person_id, registrations): the person of every id, named by its smallest id.

    ``contacts`` are texts of which one must be equal; NULL, empty and blank ones (only spaces) link nothing, nor does
    a NULL name. Rows that repeat an id belong together. Rows without an id are left out. Up to ``few`` names of a contact
    are compared in pairs, more by shared keys; both find the same links.
    """
    ids = checkpointed(registrations.filter(F.col(id_col).isNotNull()).select(id_col).distinct().withColumn("node", F.monotonically_increasing_id()))
    shared = F.explode(F.array(*[F.when(F.trim(c) != "", F.struct(F.lit(i).alias("kind"), c.alias("text"))) for i, c in enumerate(contacts)]))
    rows = registrations.join(ids, id_col).select("node", name.alias("name"), shared.alias("contact")).filter("name IS NOT NULL AND contact IS NOT NULL").select(
        "node", "name", *[F.xxhash64(F.lit(seed), "contact").alias(c) for seed, c in enumerate(CONTACT, 1)])
    # One row per contact and name: its smallest node stands for all of them.
    names = checkpointed(rows.groupBy(*CONTACT, "name").agg(F.min("node").alias("node"), F.max("node").alias("last")))
    repeated = names.filter("node <> last").select(*CONTACT, "name", F.col("node").alias("hub"))
    same = rows.join(repeated, [*CONTACT, "name"]).select("node", "hub")
    sizes = names.groupBy(*CONTACT).agg(F.count("*").alias("names")).filter("names > 1")
    several = names.drop("last").join(sizes, CONTACT)
    links = same.union(_compared(several.filter(F.col("names") <= few))).union(_by_keys(several.filter(F.col("names") > few)))
    groups = connected_components(links, "node", "hub")
    placed = ids.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    persons = placed.groupBy("component").agg(F.min(id_col).alias("person_id"), F.count("*").alias("registrations"))
    return placed.join(persons, "component").select(id_col, "person_id", "registrations")


def _compared(names: DataFrame) -> DataFrame:
    """Links (node, hub) between a contact's names, each compared with all others."""
    listed = names.groupBy(*CONTACT).agg(F.collect_list(F.struct("node", "name")).alias("others"))
    pairs = listed.select(F.explode("others").alias("one"), "others").select(
        F.col("one.node").alias("node"), F.explode(F.filter("others", lambda other: (other["node"] < F.col("one.node")) & (F.levenshtein(other["name"], F.col("one.name"), 1) >= 0))).alias("other"))
    return pairs.select("node", F.col("other.node").alias("hub"))


def _by_keys(names: DataFrame) -> DataFrame:
    """Links (node, hub) between a contact's names that share a key."""
    size = F.length("name")
    without = lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, size))
    places = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))
    key = lambda i, length, text, exact: F.struct(i.alias("place"), length.alias("length"), text.alias("text"), exact.alias("exact"))
    whole = F.lit(0)
    keys = F.concat(F.transform(places, lambda i: key(i, size, without(i), F.lit(True))), F.transform(places, lambda i: key(whole, size - 1, without(i), F.lit(False))),
                    F.array(key(whole, size, F.col("name"), F.lit(True))))
    entered = names.select("node", *CONTACT, F.explode(keys).alias("key")).select(
        "node", "key.exact", *[F.xxhash64(F.lit(seed), *CONTACT, "key.place", "key.length", "key.text").alias(f"key_{seed}") for seed in (1, 2)])
    hubs = entered.groupBy("key_1", "key_2").agg(F.min(F.when(F.col("exact"), F.col("node"))).alias("hub"), F.count("*").alias("entries")).filter("hub IS NOT NULL AND entries > 1")
    return entered.join(hubs, ["key_1", "key_2"]).select("node", "hub").filter("node <> hub").distinct()
