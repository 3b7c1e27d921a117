"""Product names: the master list of products, and corrections for lookups that find nothing.

Stock-takes spell one product in many ways.  The catalog maps every spelling to one name, so that
an item's history holds together.  Suggestions name the stored products next to a
requested name that the stock mart lacks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.scalars import LOOKUP_STRIP_CHARS, product_tokens
from tillroll.plans.lookup import STATUS_VALID, classify_requests

#: Greatest number of letters by which a suggestion may differ.
DISTANCE = 2


@F.pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Unicode composed form (NFC), which Spark has no function for."""
    return names.str.normalize("NFC")


def tidy_name(name: Column) -> Column:
    """Composed form, with every run of white space as one blank and none at the ends."""
    return F.trim(F.regexp_replace(composed(name), r"(?U)\s+", " "))


def product_catalog(product: DataFrame) -> DataFrame:
    """(product_name, product, stock_takes): every spelling in ``product`` with the product's one name.

    Spellings are of one product if their tidy forms are equal but for case and ё or е.  Its name is the
    tidy form that most stock-takes have, the first in code point order on a tie.  Null and blank
    names are left out.  Only distinct names go through Python.
    """
    names = product.filter(F.col("product_name").isNotNull()).groupBy("product_name").agg(F.count(F.lit(1)).alias("stock_takes"))
    tidy = names.withColumn("tidy", tidy_name(F.col("product_name"))).filter(F.col("tidy") != "")
    keyed = tidy.withColumn("same", F.translate(F.lower("tidy"), "ё", "е"))
    votes = keyed.groupBy("same", "tidy").agg((-F.sum("stock_takes")).alias("votes"))
    # the least (votes, name), as votes are negative
    chosen = votes.groupBy("same").agg(F.min(F.struct("votes", "tidy"))["tidy"].alias("product"))
    return keyed.join(chosen, "same").select("product_name", "product", "stock_takes")


def with_letters_left_out(text: Column, most: int) -> Column:
    """All strings that leave out up to ``most`` letters of ``text``, itself included."""
    found = F.array(text)
    for _ in range(most):
        shorter = F.flatten(F.transform(found, lambda t: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))))
        found = F.array_distinct(F.concat(F.array(text), shorter))
    return found


def near_names(tokens: DataFrame, names: DataFrame, most: int = DISTANCE) -> DataFrame:
    """(token, product_name, distance) for pairs of ``word`` values at most ``most`` edits apart.

    Two words that near have a string in common that leaves out as many letters of each, at most.
    So both sides are joined on these strings, and only pairs that share one are compared.
    """
    longest = (names.agg(F.max(F.length("word"))).first()[0] or 0) + most
    # longer tokens are near to no name
    asked = tokens.filter(F.length("word") <= longest).select("token", F.col("word").alias("asked"), F.explode(with_letters_left_out(F.col("word"), most)).alias("part"))
    held = names.select("product_name", F.col("word").alias("held"), F.explode(with_letters_left_out(F.col("word"), most)).alias("part"))
    pairs = asked.join(held, "part").select("token", "product_name", "asked", "held").distinct()
    return (pairs.withColumn("distance", F.levenshtein("asked", "held", most)).filter(F.col("distance") >= 0)
            .select("token", "product_name", "distance"))


def lookup_suggestions(mart: DataFrame, requests: DataFrame) -> DataFrame:
    """(token, product_name, distance, requests): the nearest stored names for every requested name that ``mart`` lacks.

    Names are compared in lower case and without the characters that requests lose.  All names
    that tie are given; a token without a name within ``DISTANCE`` edits has no row.
    ``requests`` counts the valid requests that ask for the token.
    """
    names = mart.select("product_name").filter(F.col("product_name").isNotNull()).distinct()
    asked = (classify_requests(requests).filter(F.col("status") == STATUS_VALID)
             .select("request_id", F.explode(F.array_distinct(product_tokens("products_text"))).alias("token")).filter(F.col("token") != "")
             .groupBy("token").agg(F.count(F.lit(1)).alias("requests")))
    unknown = asked.join(names, F.col("token") == F.col("product_name"), "left_anti")
    near = near_names(unknown.select("token", F.lower("token").alias("word")),
                      names.withColumn("word", F.lower(F.translate("product_name", LOOKUP_STRIP_CHARS, ""))))
    best = near.withColumn("least", F.min("distance").over(Window.partitionBy("token"))).filter("distance = least")
    return best.join(unknown, "token").select("token", "product_name", "distance", "requests")


# -- runnable jobs --------------------------------------------------------------

def run_product_catalog(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse, source
    job_warehouse(spark)
    return product_catalog(source(spark, root, "product"))


def run_lookup_suggestions(spark, root: str) -> DataFrame:
    from tillroll.plans.common import source
    from tillroll.plans.marts import run_dm_revizion
    return lookup_suggestions(run_dm_revizion(spark, root), source(spark, root, "lookup_requests"))
