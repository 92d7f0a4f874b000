"""Business and tip queries over a folder of feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.plans import business as B
from reviewlens.plans import nearby as N
from reviewlens.plans import places as P
from reviewlens.plans import tips as T
from reviewlens.plans.ratings import rating_triples
from reviewlens.sources.tables import read_table


def _business(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business")


def _tip(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tip")


def businesses_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business records per state, smallest count first; null is a state of its own."""
    return B.businesses_per_state(_business(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five states with most business records, ranked."""
    return B.top_states(_business(spark, data_dir))


def businesses_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business records per city within Georgia; city text compared exactly."""
    return B.businesses_per_city(_business(spark, data_dir))


def search_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mexican places in North Las Vegas rated 4 or more, grouped by name, categories,
    stars and hours."""
    return B.search_businesses(_business(spark, data_dir), "Mexican")


def top_business_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the three best groups of the Mexican search in North Las Vegas."""
    return B.top_business_names(_business(spark, data_dir))


def business_star_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (business id, stars); a count above one reveals a repeated record."""
    return B.business_star_counts(_business(spark, data_dir))


def businesses_by_state_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business record, state descending with nulls last."""
    return B.businesses_by_state_desc(_business(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per whole categories string."""
    return B.category_counts(_business(spark, data_dir))


def category_counts_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per categories string among strings containing 'Auto'."""
    return B.category_counts_matching(_business(spark, data_dir))


def price_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per price level; null and the text 'None' are separate groups."""
    return B.price_range_counts(_business(spark, data_dir))


def unpriced_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per categories string among listings priced as the text 'None'."""
    return B.unpriced_category_counts(_business(spark, data_dir))


def category_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct businesses per category tag, tags split from the categories string."""
    return B.category_tag_counts(_business(spark, data_dir))


def city_category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-rated names per city and category tag, for answering searches by lookup."""
    return B.city_category_leaders(_business(spark, data_dir))


def nearby_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three nearest well-rated open businesses per closed business and category tag."""
    return N.nearby_alternatives(_business(spark, data_dir))


def repeated_business_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business ids with several records, and how many distinct records they have."""
    return B.repeated_business_records(_business(spark, data_dir))


def business_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name of the most tipped business id."""
    return T.business_name_of(_business(spark, data_dir), T.most_tipped_id(_tip(spark, data_dir)))


def most_tipped_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business ids with more than one tip, most tipped first."""
    return T.most_tipped_businesses(_tip(spark, data_dir))


def compliment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips per compliment count, among complimented tips."""
    return T.compliment_histogram(_tip(spark, data_dir))


def complimented_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most complimented tips of the most tipped business id."""
    tip = _tip(spark, data_dir)
    return T.complimented_tips(tip, T.most_tipped_id(tip))


def top_complimented_tips_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most complimented tips of every business."""
    return T.top_complimented_tips_per_business(_tip(spark, data_dir))


def most_tipped_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most tipped businesses with their names and complimented-tip counts."""
    return T.most_tipped_named(_business(spark, data_dir), _tip(spark, data_dir))


def orphan_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tipped business ids that match no listing, with their tip counts."""
    return T.orphan_tips(_tip(spark, data_dir), _business(spark, data_dir))


def tip_activity_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips, complimented tips and distinct tippers per listed business."""
    return T.tip_activity_by_business(_business(spark, data_dir), _tip(spark, data_dir))


def tip_date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and malformed tip dates per business, with the valid date range."""
    return T.tip_date_quality(_tip(spark, data_dir))


def merge_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business ids that are one place, with the reviews of all ids of the place."""
    return P.merge_listings(_business(spark, data_dir), rating_triples(read_table(spark, data_dir, "review")))
