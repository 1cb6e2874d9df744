"""Ballot mailing lists and the wide matched-roster staging table.

``matched_roster`` holds submitted member rosters with the outside matching
service's columns appended, all as text.  A ballot goes to pending and
on-leave members flagged exactly ``'Y'``, at one complete address: the
matched mailing address, or -- when its first line is NULL -- the whole
submitted address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unionframe.operators.columns import fallback_block
from unionframe.operators.quality import null_profile
from unionframe.session import run_folder
from unionframe.sources.tables import read_table, stage_all_text

BALLOT_ROSTERS = ["pending", "on_leave"]
PASSED_THROUGH = [
    "col0_local_district", "col1_local", "col2_local_name", "col5_member_number",
    "col11_member_status", "col7_clock", "first_name", "middle_name", "last_name", "name_suffix",
]
ADDRESS = ["addr_line_1", "addr_line_2", "city", "state", "zip"]
MAILING = ["mail_address_line_1", "mail_address_line_2", "mail_address_city", "mail_address_state", "mail_address_zip"]
# The submitted address in the order the list uses it: address 2 goes on
# line 1 and address 1 on line 2.
SUBMITTED = ["col14_address2", "col13_address1", "col16_city", "col17_province_state", "col18_zip"]
MATCHED_ROSTER_COLUMNS = [
    "col5_member_number", "roster", "col0_local_district", "col1_local", "col2_local_name", "col3_employer",
    "col7_clock", "col11_member_status", "col12_cell_phone", "col13_address1", "col14_address2", "col16_city",
    "col17_province_state", "col18_zip", "match_id", "match_confidence", "first_name", "middle_name",
    "last_name", "name_suffix", "mail_address_line_1", "mail_address_line_2", "mail_address_city",
    "mail_address_state", "mail_address_zip", "registration_address_line_1", "registration_address_city",
    "registration_address_state", "county_name", "congressional_district", "partisanship_model",
    "absentee_flag", "receive_ballot",
]


def eligible_for_ballot(roster: DataFrame) -> DataFrame:
    """Pending and on-leave rows whose flag is exactly 'Y' (case and spaces matter)."""
    return roster.where(F.col("roster").isin(BALLOT_ROSTERS) & (F.col("receive_ballot") == "Y"))


def ballot_mailing_list(roster: DataFrame) -> DataFrame:
    """One row per eligible roster row, with one whole address.

    Repeated rows and members on both rosters stay; ``ballot_list_repeats``
    reports them.  An empty-string mailing line 1 is a present address.
    """
    address = fallback_block(
        F.col("mail_address_line_1"), [F.col(c) for c in MAILING], [F.col(c) for c in SUBMITTED]
    )
    return eligible_for_ballot(roster).select(
        *PASSED_THROUGH, *[a.alias(n) for a, n in zip(address, ADDRESS)]
    )


def ballot_list_repeats(roster: DataFrame) -> DataFrame:
    """Members who would get more than one ballot: rows, rosters, distinct addresses."""
    mailing = eligible_for_ballot(roster).select(
        "col5_member_number",
        "roster",
        F.struct(*fallback_block(F.col("mail_address_line_1"), [F.col(c) for c in MAILING], [F.col(c) for c in SUBMITTED])).alias("address"),
    )
    return (
        mailing.groupBy("col5_member_number")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set("roster")).alias("rosters"),
            F.count_distinct("address").alias("distinct_addresses"),
        )
        .where(F.col("rows") >= 2)
    )


def matched_roster_null_profile(roster: DataFrame) -> DataFrame:
    """Per column of the wide roster: NULL and empty counts, any/all NULL."""
    return null_profile(roster, MATCHED_ROSTER_COLUMNS, with_empty=True)


def run_ballot_mailing_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ballot_mailing_list(read_table(spark, tables_dir, "matched_roster"))


def run_ballot_list_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ballot_list_repeats(read_table(spark, tables_dir, "matched_roster"))


def run_matched_roster_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matched_roster_null_profile(read_table(spark, tables_dir, "matched_roster"))


def run_matched_roster_staging(spark: SparkSession, tables_dir: str, table_name: str = "matched_roster_staging") -> DataFrame:
    """Drop and recreate the all-text staging table, load the roster, return its contents.

    The table is external, in a new folder of this run under the session's
    shared checkpoint folder.
    """
    roster = read_table(spark, tables_dir, "matched_roster").select(*MATCHED_ROSTER_COLUMNS)
    return stage_all_text(roster, table_name, run_folder(spark, "staging"))
