"""The derived tables of one raw extract, built lazily as one growing plan.

``LoanData`` names every intermediate table of the cleaning and scoring flow.
Nothing runs until an action is called on one of them; Spark then compiles
the whole chain, prunes the raw columns each branch reads and pushes filters
to the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.keys import packed, unpacked
from loanlens.functions.points import CODED_POLICY, ScorePolicy
from loanlens.functions.values import has_values, money, normalize_state, truncated_count
from loanlens.operators import cleaning, entities, exclusion, scoring, servicing
from loanlens.operators.entities import split_customers, split_defaulters
from loanlens.sources.tables import (
    read_loan_records,
    read_member_exclusions,
)

# Load time stamped on cleaned rows when a caller gives none. A fixed value keeps
# reruns of the same inputs byte-for-byte identical.
DEFAULT_AS_OF = "2019-12-31 00:00:00"


class LoanData:
    """Every table derived from a raw extract and a caller's exclusion list.

    ``states`` are the latest servicing updates, one per loan, that the rows of ``raw`` don't hold yet.
    """

    def __init__(self, raw: DataFrame, member_exclusions: DataFrame | None = None,
                 as_of=DEFAULT_AS_OF, states: DataFrame | None = None):
        self._listed, self._states = raw, states
        self.raw = self._updated(raw)
        self._member_exclusions = member_exclusions
        self.as_of = as_of

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> LoanData:
        return cls(read_loan_records(spark, data_dir), read_member_exclusions(spark, data_dir), as_of)

    def _updated(self, rows: DataFrame) -> DataFrame:
        return rows if self._states is None else servicing.apply_updates(rows, self._states)

    @property
    def spark(self) -> SparkSession:
        return self.raw.sparkSession

    @cached_property
    def member_exclusions(self) -> DataFrame:
        if self._member_exclusions is None:
            return self.spark.createDataFrame([], "entry_id bigint, member_id string")
        return self._member_exclusions

    # --- split ---------------------------------------------------------------
    @cached_property
    def keyed(self) -> DataFrame:
        return entities.with_member_key(self.raw)

    @cached_property
    def customers_split(self) -> DataFrame:
        return entities.split_customers(self.keyed)

    @cached_property
    def loans_split(self) -> DataFrame:
        return entities.split_loans(self.keyed)

    @cached_property
    def repayments_split(self) -> DataFrame:
        return entities.split_repayments(self.keyed)

    @cached_property
    def defaulters_split(self) -> DataFrame:
        return entities.split_defaulters(self.keyed)

    # --- clean ---------------------------------------------------------------
    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.customers_split, self.as_of)

    @cached_property
    def loans(self) -> DataFrame:
        return cleaning.clean_loans(self.loans_split, self.as_of)

    @cached_property
    def repayments(self) -> DataFrame:
        return cleaning.clean_repayments(self.repayments_split, self.as_of)

    @cached_property
    def delinquencies(self) -> DataFrame:
        return cleaning.delinquent_members(self.defaulters_split)

    @cached_property
    def flagged(self) -> DataFrame:
        return cleaning.flagged_members(self.defaulters_split)

    @cached_property
    def details(self) -> DataFrame:
        return cleaning.record_details(self.defaulters_split)

    # --- exclusion -----------------------------------------------------------
    @cached_property
    def key_counts(self) -> DataFrame:
        """Raw rows per borrower key (record details hold one row per raw row)."""
        return exclusion.key_counts(self.details)

    @cached_property
    def repeated(self) -> DataFrame:
        """Keys on more than one row of cleaned customers, delinquencies or record details.

        All three come from the same raw rows: record details keep one row per
        raw row, and the other two keep a subset of each borrower's raw rows.
        So a key repeated in customers or delinquencies is repeated in record
        details too, and counting record details alone gives the same list
        with one scan and one map-side-combined aggregate.
        """
        return self.key_counts.where(F.col("rows") > 1).select("member_id")

    @cached_property
    def excluded(self) -> DataFrame:
        return exclusion.exclusion_list(self.repeated, self.member_exclusions)

    @cached_property
    def excluded_keys(self) -> DataFrame:
        """The exclusion list without de-duplication, for anti joins."""
        return exclusion.excluded_keys(self.repeated, self.member_exclusions)

    @cached_property
    def kept_rows(self) -> DataFrame:
        """The raw row of every borrower that survives the exclusion list: keys on one
        raw row only, without those the caller lists."""
        return exclusion.exclude(exclusion.single_rows(self.keyed), exclusion.listed_members(self.member_exclusions))

    @cached_property
    def deduped(self) -> dict[str, DataFrame]:
        """The one-row-per-borrower tables: cleaned customers, delinquencies and
        record details without excluded borrowers.

        Each is a projection of the kept borrowers' single raw rows, filtered as
        its table's cleaning filters; one row per borrower needs no
        de-duplication, and the customers' tenure fill still comes from all
        cleaned customers.
        """
        kept = self.kept_rows
        customers = cleaning.clean_customers(
            split_customers(kept), self.as_of, fill_from=cleaning.customers_parsed(self.customers_split),
            rows_are_distinct=True,
        )
        return {
            "customers_new": customers,
            "delinquencies_new": cleaning.delinquent_members(split_defaulters(kept)),
            "record_details_new": cleaning.record_details(split_defaulters(kept)),
        }

    def joined_deduped(self) -> dict[str, DataFrame]:
        """The same tables made by anti joins of the cleaned tables with the list."""
        return exclusion.dedupe_members(
            self.customers, self.delinquencies, self.details, self.excluded_keys,
        )

    # --- scoring -------------------------------------------------------------
    @cached_property
    def kept_listings(self) -> DataFrame:
        """The raw row of every borrower that survives the exclusion list.

        Such a borrower has exactly one raw row: record details keep one row
        per raw row, and any key on two rows is repeated, hence excluded. So
        the borrower's cleaned loan, delinquency, record-detail and customer
        rows are all projections of that one row, and the joins on
        ``member_id`` that would match them reduce to row filters here. Only
        complete loans are kept, as loan cleaning keeps only those.
        """
        return cleaning.loans_complete(self.kept_rows)

    @cached_property
    def payments(self) -> DataFrame:
        """``id``, last and total payment of every cleaned repayment row.

        An update replaces all that these two come from, so they are worked out before
        the rows meet their loans' states, and only they move.
        """
        paid = self._listed.select("id", *cleaning.payment_amounts(self._listed))
        if self._states is not None:
            latest = self._states.select("loan_id", *cleaning.payment_amounts(self._states))
            paid = servicing.apply_updates(paid, latest, paid.columns[1:])
        return paid.where(F.col("total_payment_received").isNotNull())

    def _listing_inputs(self, with_customer: bool) -> DataFrame:
        """Rule inputs from the rows of ``kept_listings`` with a delinquency record, and an income if ``with_customer``.

        Such rows are few, so only their values are carried when the rows of each borrower are
        counted. Updates change none of a borrower's attributes and are looked up afterwards.
        """
        columns = [
            "id",
            money("installment").alias("monthly_installment"),
            money("funded_amnt").alias("funded_amount"),
            "loan_status",
            truncated_count("delinq_2yrs", True).alias("delinq_2yrs"),
            truncated_count("pub_rec", True).alias("pub_rec"),
            truncated_count("pub_rec_bankruptcies", True).alias("pub_rec_bankruptcies"),
            truncated_count("inq_last_6mths", True).alias("inq_last_6mths"),
        ]
        if with_customer:
            columns += [
                "home_ownership",
                money("tot_hi_cred_lim").alias("total_high_credit_limit"),
                "grade", "sub_grade",
                normalize_state("addr_state").alias("address_state"),
            ]
        keyed = entities.with_member_key(self._listed)
        settled = [name for name in cleaning.LOAN_REQUIRED if name not in servicing.UPDATED_COLUMNS]
        wanted = cleaning.is_delinquent() & has_values(keyed, settled)
        if with_customer:
            wanted = wanted & money("annual_inc").isNotNull()
        short = packed("member_id").alias("member_id")
        single = exclusion.single_rows(keyed.select(short, F.when(wanted, F.struct(*columns)).alias("row")))
        kept = exclusion.exclude(
            single.where(F.col("row").isNotNull()), exclusion.listed_members(self.member_exclusions).select(short))
        rows = self._updated(kept.select("member_id", "row.*"))
        rows = rows.where(has_values(rows, [name for name in cleaning.LOAN_REQUIRED if name not in settled]))
        return rows.join(self.payments, on="id", how="inner").withColumn("member_id", unpacked("member_id"))

    @cached_property
    def history_inputs(self) -> DataFrame:
        """Payment and credit-history rule inputs: kept borrowers with a delinquency record."""
        return self._listing_inputs(with_customer=False).drop("id")

    @cached_property
    def scoring_inputs(self) -> DataFrame:
        """Every value the ten rules read: kept borrowers with a delinquency record and
        a cleaned customer row (one with a stated income)."""
        return self._scored_inputs.drop("id")

    @cached_property
    def _scored_inputs(self) -> DataFrame:
        return self._listing_inputs(with_customer=True)

    @cached_property
    def consolidated(self) -> DataFrame:
        """One row per kept cleaned loan with its repayment, borrower and credit history.

        Built from each kept borrower's single raw row: the borrower columns are
        present when that row is a cleaned customer row (income stated), the
        delinquency count when it is in the delinquency extract, and the
        record counts always; repayments are left-joined on ``loan_id``.
        """
        listing = self.kept_listings
        has_customer = money("annual_inc").isNotNull()
        delinquent = cleaning.is_delinquent()

        def when_customer(column):
            return F.when(has_customer, column)

        rows = listing.select(
            F.col("id").alias("loan_id"), "member_id",
            money("funded_amnt").alias("funded_amount"), "loan_status",
            cleaning.normalize_purpose("purpose").alias("loan_purpose"),
            when_customer(money("annual_inc")).alias("annual_income"),
            when_customer(normalize_state("addr_state")).alias("address_state"),
            when_customer(F.col("grade")).alias("grade"),
            when_customer(F.col("sub_grade")).alias("sub_grade"),
            F.when(delinquent, truncated_count("delinq_2yrs", True)).alias("delinq_2yrs"),
            truncated_count("pub_rec", True).alias("pub_rec"),
            truncated_count("inq_last_6mths", True).alias("inq_last_6mths"),
        )
        payments = self.repayments.select("loan_id", "total_payment_received", "last_payment_amount")
        return rows.join(payments, on="loan_id", how="left").select(
            "loan_id", "member_id", "funded_amount", "loan_status", "loan_purpose",
            "total_payment_received", "last_payment_amount", "annual_income", "address_state",
            "grade", "sub_grade", "delinq_2yrs", "pub_rec", "inq_last_6mths",
        )

    def joined_scoring_inputs(self) -> DataFrame:
        """The same inputs assembled by joining the cleaned tables on the borrower key,
        as ``scoring.scoring_inputs`` does for tables of any origin."""
        return scoring.scoring_inputs(
            exclusion.single_rows(self.loans), self.repayments, self.delinquencies,
            self.details, self.customers, self.excluded_keys,
        )

    def scores(self, policy: ScorePolicy = CODED_POLICY) -> DataFrame:
        return scoring.score_members(self.scoring_inputs, policy)

    def scored_listings(self, policy: ScorePolicy = CODED_POLICY) -> DataFrame:
        """The scores with the ``id`` and ``loan_status`` of each borrower's one raw row."""
        return scoring.score_members(self._scored_inputs, policy, keep=("member_id", "id", "loan_status"))

    def tables(self) -> dict[str, DataFrame]:
        """Every derived table by the name SQL users know it under."""
        deduped = self.deduped
        return {
            "keyed_loans": self.keyed,
            "customers_raw": self.customers_split,
            "loans_raw": self.loans_split,
            "repayments_raw": self.repayments_split,
            "defaulters_raw": self.defaulters_split,
            "customers": self.customers,
            "loans": self.loans,
            "loans_repayments": self.repayments,
            "loans_defaulters_delinq": self.delinquencies,
            "loans_defaulters_records_enq": self.flagged,
            "loans_defaulters_detail_rec_enq": self.details,
            "excluded_members": self.excluded,
            "customers_new": deduped["customers_new"],
            "loans_defaulters_delinq_new": deduped["delinquencies_new"],
            "loans_defaulters_detail_rec_enq_new": deduped["record_details_new"],
            "loan_scores": self.scores(),
        }

    def register_views(self, prefix: str = "") -> list[str]:
        """Register every derived table as a session view so it can be queried with SQL.

        Views are names for the lazy plans, not copies: a SQL query over them
        compiles into the same plan the DataFrame calls would.
        """
        names = []
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
        return names
