"""Feed definitions for the lake: topics, raw schemas and daily partition keys."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column

from zoneflow.functions.times import day_prefix, post_time, utc_day
from zoneflow.functions.values import null_if_empty

# Columns in source file order, with their data types after cleansing.
TRANSACTION_TYPES = {
    "transaction_id": "string",
    "user_id": "bigint",
    "product_id": "bigint",
    "date": "date",
    "quantity": "bigint",
    "total_amount": "double",
    "payment_method": "string",
}
AD_TYPES = {
    "campaign_id": "string",
    "campaign_name": "string",
    "ad_set_name": "string",
    "ad_id": "string",
    "ad_name": "string",
    "platform": "string",
    "objective": "string",
    "start_date": "date",
    "end_date": "date",
    "budget": "double",
    "impressions": "bigint",
    "clicks": "bigint",
    "ctr": "double",
    "cpc": "double",
    "conversions": "bigint",
    "conversion_rate": "double",
    "cost_per_conversion": "double",
}
# Posts are published and ingested as JSON, so they are already typed in the raw zone.
POST_TYPES = {
    "post_id": "string",
    "user_id": "bigint",
    "content": "string",
    "hashtags": "array<string>",
    "mentions": "array<bigint>",
    "timestamp": "string",
}
# Columns read from the exports. The user password column is omitted so that it never reaches any output.
EXPORT_TYPES = {
    "user_actions": {
        "log_id": "string",
        "user_id": "bigint",
        "action": "string",
        "timestamp": "string",
    },
    "products": {
        "id": "bigint",
        **dict.fromkeys(
            ("title", "price", "description", "category", "image", "rating"), "string"
        ),
    },
    "users": {
        "id": "bigint",
        **dict.fromkeys(
            (
                "email",
                "username",
                "name",
                "address",
                "phone",
                "customer_unique_id",
                "__v",
            ),
            "string",
        ),
    },
}

# Sentinel for a missing user ID in the cleansed zone.
UNKNOWN_USER = -1


def to_schema_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


@dataclass(frozen=True, eq=False)
class Feed:
    """Configuration for ingesting one record type from a topic into a raw zone dataset."""

    topic: str
    dataset: str
    raw_types: Mapping[str, str]
    id_field: str
    day_field: str
    cut_day: Callable[[Column], Column]

    def day(self, text: Column) -> Column:
        """Derive the daily partition value from the raw ``day_field`` text, or null if there is none."""
        return null_if_empty(self.cut_day(text))


TRANSACTIONS = Feed(
    topic="transactions",
    dataset="transactions",
    raw_types=dict.fromkeys(TRANSACTION_TYPES, "string"),
    id_field="transaction_id",
    day_field="date",
    cut_day=day_prefix,
)
ADS = Feed(
    topic="ads",
    dataset="ads",
    raw_types=dict.fromkeys(AD_TYPES, "string"),
    id_field="ad_id",
    day_field="start_date",
    cut_day=day_prefix,
)
LOGS = Feed(
    topic="logs",
    dataset="logs",
    raw_types={"date": "string", "content": "string"},
    id_field="content",
    day_field="date",
    cut_day=lambda token: token,
)
SOCIAL_POSTS = Feed(
    topic="social_posts",
    dataset="social_logs",
    raw_types=POST_TYPES,
    id_field="post_id",
    day_field="timestamp",
    cut_day=lambda text: utc_day(post_time(text)).cast("string"),
)
FEEDS = (TRANSACTIONS, ADS, LOGS, SOCIAL_POSTS)
# This feed has no route and the consumer does not subscribe to it. Legacy raw zones store it with the server logs.
USER_ACTIONS = Feed(
    topic="user_actions",
    dataset="user_actions",
    raw_types=dict.fromkeys(EXPORT_TYPES["user_actions"], "string"),
    id_field="log_id",
    day_field="timestamp",
    cut_day=day_prefix,
)
