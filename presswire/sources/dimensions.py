"""Built-in dimension variants.

Deployments normally pass their own country table (``alpha2, alpha3``). The
original outlet-country recoding used the fixed table below, in which several
three-letter codes differ from ISO 3166 (for example CN to CAN, SE to SEN, AU
to AUT) and some targets are shared by two keys; results that must agree with
documents produced by that recoding can pass this table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Two-letter to three-letter pairs of the original outlet-country recoding, in its order.
LEGACY_COUNTRY_PAIRS = (
    "DE:DEU NO:NOR NP:NPL RU:RUS HK:CHN BE:BEL TW:TWN BG:BGR JP:JPN DK:DNK NZ:NZL FR:FRA "
    "QA:QAT SE:SEN SG:SVK GB:GBR ID:IND IE:ISL US:USA CA:CAN EG:EQY MP:MYS IL:ISL AE:ARE "
    "IN:IND CH:CHN ZA:ZAF KR:KOR SZ:SWZ IR:IRN IS:ISR CN:CAN MY:MYS ES:ESP AR:ARG VG:VEN "
    "AT:ATA AU:AUT TH:THA LB:LBN VN:VNM AZ:AZE PL:POL NL:NLD TR:TUR LK:LKA"
)


def legacy_country_codes(spark: SparkSession) -> DataFrame:
    """The legacy recoding as an ``alpha2, alpha3`` table."""
    pairs = [tuple(p.split(":")) for p in LEGACY_COUNTRY_PAIRS.split()]
    return spark.createDataFrame(pairs, "alpha2 string, alpha3 string")
