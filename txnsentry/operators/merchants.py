"""What the raw descriptors and the fraud reports tell about merchants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.functions.csv import field
from txnsentry.operators import validate as V
from txnsentry.operators.summaries import confirmed_keys

SUPPORT = (9, 10)                  # share of a merchant's lines that must begin with its name


def merchant_full_names(txn_lines: DataFrame) -> DataFrame:
    """The longest run of first words with which nearly all descriptors of a merchant begin.

    Equal descriptors are counted first, so a busy merchant costs one row for each
    spelling.  Only one run of each length can reach the support, as it is over a half.
    Lines without a merchant number are left out.
    """
    words = F.filter(F.split(field(F.col("_fields"), 6), "[ \t]+"), lambda w: w != "")
    lines = V.accepted_transactions(V.classify_transaction_lines(txn_lines), ["_fields"]).where("merchant_number != ''")
    spellings = lines.select("merchant_number", words.alias("words")).groupBy("merchant_number", "words").agg(F.count(F.lit(1)).alias("lines"))
    merchants = spellings.groupBy("merchant_number").agg(F.sum("lines").alias("txns"), F.count(F.lit(1)).alias("descriptors"))
    begins = F.transform("words", lambda _, i: F.slice("words", 1, i + 1))
    support = spellings.select("merchant_number", "lines", F.explode(begins).alias("begin")).groupBy("merchant_number", "begin").agg(
        F.sum("lines").alias("lines"))
    least, of = SUPPORT
    names = support.join(merchants, "merchant_number").where(F.col("lines") * of >= F.col("txns") * least).groupBy("merchant_number").agg(
        F.array_join(F.max_by("begin", F.size("begin")), " ").alias("full_name"))
    return merchants.join(names, "merchant_number", "left").select("merchant_number", "txns", "descriptors", "full_name")


def merchant_compromise_points(txn: DataFrame, cases: DataFrame) -> DataFrame:
    """Merchants that fraud victims had used before their fraud began, with how many others did.

    A victim's fraud begins with its earliest confirmed transaction.  Each account counts
    once per merchant, by its first use, which an aggregate finds before anything is joined.
    """
    dated = txn.where("transaction_datetime is not null")
    victims = dated.join(confirmed_keys(cases), ["account_number", "tran_number"], "left_semi").groupBy("account_number").agg(
        F.min("transaction_datetime").alias("began"))
    used = dated.where("merchant_number is not null").groupBy("merchant_number", "account_number").agg(
        F.min("transaction_datetime").alias("first_use"))
    counts = used.join(victims, "account_number", "left").groupBy("merchant_number").agg(
        F.count_if(F.col("first_use") < F.col("began")).alias("exposed_victims"), F.count_if(F.col("began").isNull()).alias("other_accounts"))
    return counts.where("exposed_victims > 0").withColumn(
        "rate", F.col("exposed_victims") / (F.col("exposed_victims") + F.col("other_accounts")))


MERCHANT_COMPROMISE_POINTS_SQL = """
WITH confirmed AS (
  SELECT DISTINCT account_number, tran_number FROM fraud_cases WHERE lower(trim(outcome, ' ')) = 'confirmed'),
dated AS (SELECT * FROM txn_store WHERE transaction_datetime IS NOT NULL),
victims AS (
  SELECT account_number, min(transaction_datetime) AS began
  FROM dated JOIN confirmed USING (account_number, tran_number) GROUP BY account_number),
exposed AS (
  SELECT d.merchant_number, count(DISTINCT d.account_number) AS victims
  FROM dated d JOIN victims v ON v.account_number = d.account_number AND d.transaction_datetime < v.began
  WHERE d.merchant_number IS NOT NULL GROUP BY d.merchant_number),
others AS (
  SELECT merchant_number, count(DISTINCT account_number) AS accounts
  FROM dated WHERE account_number NOT IN (SELECT account_number FROM victims) GROUP BY merchant_number)
SELECT e.merchant_number, e.victims AS exposed_victims, coalesce(o.accounts, 0) AS other_accounts,
       e.victims / (e.victims + coalesce(o.accounts, 0)) AS rate
FROM exposed e LEFT JOIN others o USING (merchant_number)
"""
