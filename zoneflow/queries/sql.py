"""Building blocks of the SQL statements. They restate the rules on their own and share no code with the jobs.

Functions named after a value give an expression; the others take and give something to select ``FROM``.
"""

TRANSACTION_COLUMNS = "transaction_id user_id product_id date quantity total_amount payment_method".split()
AD_COLUMNS = (
    "campaign_id campaign_name ad_set_name ad_id ad_name platform objective start_date end_date budget "
    "impressions clicks ctr cpc conversions conversion_rate cost_per_conversion"
).split()


def text(value: str) -> str:
    return f"nullif(nullif({value}, ''), 'nan')"


def null_if_flagged_bad(value: str) -> str:
    return f"CASE WHEN NOT ends_with({value}, '_bad') THEN {text(value)} END"


def _if_matches(value: str, pattern: str, result: str) -> str:
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') THEN {result} END"


def parse_integer(value: str) -> str:
    return _if_matches(
        value, "-?[0-9]+([.]0*)?", f"try_cast(split_part({value}, '.', 1) AS BIGINT)"
    )


def number(value: str) -> str:
    return _if_matches(
        value, "-?([0-9]+[.]?[0-9]*|[.][0-9]+)", f"try_cast({value} AS DOUBLE) + 0"
    )


def date(value: str) -> str:
    return _if_matches(
        value, "[0-9]{4}-[0-9]{2}-[0-9]{2}", f"try_cast({value} AS DATE)"
    )


def first_word(value: str) -> str:
    return f"split_part({value}, ' ', 1)"


def parse_timestamp(value: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return _if_matches(value, pattern, f"try_cast({value} AS TIMESTAMP)")


def parse_post_timestamp(value: str) -> str:
    return f"coalesce({_if_matches(value, '[0-9]{1,13}', f'epoch_ms(try_cast({value} AS BIGINT))')}, {parse_timestamp(value)})"


def utc(value: str) -> str:
    return f"make_timestamp(epoch_us({value}))"


def field(name: str) -> str:
    """The text of a field of the JSON column ``record``."""
    return f"json_extract_string(record, '$.{name}')"


def csv_fields(names: list[str]) -> str:
    """Fields as they come back from a CSV file, which cannot tell empty from null."""
    return ", ".join(f"""nullif({field(name)}, '') AS "{name}" """ for name in names)


RESPONSE_TIME = number("regexp_extract(content, 'response_time=([0-9.]+)s', 1)")
LOG_USER = parse_integer("regexp_extract(content, 'user_id=([0-9.]+)', 1)")
REQUEST_TIME = parse_timestamp(r"regexp_extract(content, '^\[(.{19})\]', 1)")

POST_FIELDS = f"""
    {field("post_id")} AS post_id,
    CASE WHEN json_type(record, '$.user_id') LIKE '%BIGINT' THEN try_cast({field("user_id")} AS BIGINT) END AS user_id,
    {field("content")} AS content,
    if(json_type(record, '$.hashtags') = 'ARRAY', json_extract(record, '$.hashtags'), NULL)::VARCHAR[] AS hashtags,
    if(json_type(record, '$.mentions') = 'ARRAY', json_extract(record, '$.mentions'), NULL)::BIGINT[] AS mentions,
    {field("timestamp")} AS "timestamp"
"""


def json_of_type(value: str, json_type: str) -> str:
    strict = rf"regexp_replace({value}, '([:,\[]\s*)NaN', '\1null', 'g')"
    return f"CASE WHEN json_valid({value}) THEN CASE WHEN json_type({value}) = '{json_type}' THEN {strict} END END"


def first_per_key(rows: str, key: str, order: str) -> str:
    return f"(SELECT * FROM {rows} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"


def top_ten(rows: str, measure: str, item: str, per: str | None = None) -> str:
    window = f"{f'PARTITION BY {per}' if per else ''} ORDER BY round({measure}, 9) DESC NULLS LAST, {item} NULLS LAST"
    return f"(SELECT (row_number() OVER ({window}))::INTEGER AS rank, * FROM {rows} QUALIFY rank <= 10)"


def typed_transactions(raw: str = "raw_transactions") -> str:
    return f"""(
        SELECT {text("transaction_id")} AS transaction_id, {parse_integer("user_id")} AS user_id,
               {parse_integer("product_id")} AS product_id, {date(first_word("date"))} AS date,
               {parse_integer("quantity")} AS quantity, {number("total_amount")} AS total_amount,
               {text("payment_method")} AS payment_method
        FROM {raw})"""


def transactions_with_defaults(raw: str = "raw_transactions") -> str:
    return f"""(
        SELECT * REPLACE (coalesce(user_id, -1) AS user_id, coalesce(total_amount, 0) AS total_amount,
                          coalesce(payment_method, 'Unknown') AS payment_method),
               product_id IS NULL OR quantity IS NULL AS is_incomplete
        FROM {typed_transactions(raw)} WHERE date IS NOT NULL)"""


def transactions(raw: str = "raw_transactions") -> str:
    order = "is_incomplete, date, user_id, product_id, quantity, total_amount, payment_method"
    return first_per_key(transactions_with_defaults(raw), "transaction_id", order)


def ad_value(name: str) -> str:
    if name.endswith("_date"):
        return date(first_word(name))
    if name in ("impressions", "clicks", "conversions"):
        return parse_integer(name)
    return (
        text(name)
        if AD_COLUMNS.index(name) < AD_COLUMNS.index("budget")
        else number(name)
    )


def typed_ads(raw: str = "raw_ads") -> str:
    return f"(SELECT {', '.join(f'{ad_value(name)} AS {name}' for name in AD_COLUMNS)} FROM {raw})"


def ads_with_defaults(raw: str = "raw_ads") -> str:
    zeros = "impressions clicks conversions ctr cpc conversion_rate".split()
    return f"""(
        SELECT * REPLACE (coalesce(ad_name, 'Unknown Ad') AS ad_name, coalesce(platform, 'Unknown') AS platform,
                          coalesce(objective, 'Unknown') AS objective,
                          {", ".join(f"coalesce({name}, 0) AS {name}" for name in zeros)}),
               start_date AS date
        FROM {typed_ads(raw)})"""


def cleansed_ads(raw: str = "raw_ads") -> str:
    return first_per_key(
        ads_with_defaults(raw),
        "ad_name, platform, objective",
        ", ".join(["start_date", *AD_COLUMNS]),
    )


def logs(raw: str = "raw_logs") -> str:
    return f"""(
        SELECT DISTINCT nullif(date, '') AS date, {RESPONSE_TIME} AS response_time, {LOG_USER} AS user_id FROM {raw})"""


def timed_requests(raw: str = "raw_logs") -> str:
    return f"""(
        SELECT {REQUEST_TIME} AS request_at, {RESPONSE_TIME} AS response_time, {LOG_USER} AS user_id
        FROM (SELECT DISTINCT content FROM {raw}) WHERE request_at IS NOT NULL AND response_time IS NOT NULL)"""


def posts(raw: str = "raw_social_posts") -> str:
    tidy = f"""(
        SELECT post_id, coalesce(user_id, -1) AS user_id, content,
               coalesce(list_sort(list_distinct([lower(tag) FOR tag IN hashtags IF tag <> ''])), []) AS hashtags,
               coalesce(list_sort(list_distinct(mentions)), []) AS mentions,
               {parse_post_timestamp('"timestamp"')} AS posted_at, posted_at::DATE AS date
        FROM {raw} WHERE posted_at IS NOT NULL)"""
    return first_per_key(
        tidy, "post_id", "posted_at DESC, user_id, content, hashtags, mentions"
    )


def actions(raw: str = "user_actions") -> str:
    timed = f"""(
        SELECT {text("log_id")} AS log_id, coalesce(user_id, -1) AS user_id,
               coalesce({text("action")}, 'Unknown') AS action,
               {parse_timestamp('"timestamp"')} AS acted_at, acted_at::DATE AS date
        FROM {raw} WHERE acted_at IS NOT NULL)"""
    return first_per_key(timed, "log_id", "acted_at, user_id, action")


def _dict_field(column: str, name: str) -> str:
    requoted = rf"""regexp_replace({column}, '"([^"]*)"|''([^'']*)''', '"\1\2"', 'g')"""
    return f"json_extract_string({json_of_type(requoted, 'OBJECT')}, '$.{name}')"


def cleansed_products(raw: str = "raw_products") -> str:
    typed = f"""(
        SELECT id, {text("title")} AS title, {number("price")} AS price, {text("description")} AS description,
               {text("category")} AS category, {text("image")} AS image,
               {number(_dict_field("rating", "rate"))} AS rating_rate,
               {parse_integer(_dict_field("rating", "count"))} AS rating_count
        FROM {raw} WHERE id IS NOT NULL)"""
    return first_per_key(
        typed,
        "id",
        "price, category, title, description, image, rating_rate, rating_count",
    )


def users() -> str:
    flat = f"""(
        SELECT id, lower({null_if_flagged_bad("email")}) AS email, {null_if_flagged_bad("username")} AS username,
               {_dict_field("name", "firstname")} AS firstname, {_dict_field("name", "lastname")} AS lastname,
               {_dict_field("address", "city")} AS city, {_dict_field("address", "zipcode")} AS zipcode,
               {null_if_flagged_bad("phone")} AS phone, {null_if_flagged_bad("customer_unique_id")} AS customer_unique_id,
               {parse_integer("__v")} AS revision
        FROM raw_users WHERE id IS NOT NULL)"""
    order = "revision DESC NULLS LAST, email, username, firstname, lastname, city, zipcode, phone, customer_unique_id"
    return first_per_key(flat, "id", order)


def decoded_messages(messages: str = "topic_messages") -> str:
    """The messages of the four topics with their JSON ``record`` and day ``dt``."""
    return f"""(
        SELECT *, nullif(CASE topic WHEN 'transactions' THEN {first_word(field("date"))}
                                    WHEN 'ads' THEN {first_word(field("start_date"))}
                                    WHEN 'logs' THEN {field("date")}
                                    ELSE strftime({parse_post_timestamp(field("timestamp"))}, '%Y-%m-%d') END, '') AS dt
        FROM (SELECT *, {json_of_type("value", "OBJECT")} AS record FROM {messages})
        WHERE topic IN ('transactions', 'ads', 'logs', 'social_posts'))"""


def landed_records(topic: str, messages: str = "topic_messages") -> str:
    columns = {
        "transactions": csv_fields(TRANSACTION_COLUMNS),
        "ads": csv_fields(AD_COLUMNS),
        "logs": csv_fields(["date", "content"]),
        "social_posts": POST_FIELDS,
    }
    return f"(SELECT dt, {columns[topic]} FROM {decoded_messages(messages)} WHERE topic = '{topic}' AND dt IS NOT NULL)"


def routed_files(files: str) -> str:
    return f"""(
        SELECT *, nullif(regexp_extract(path, '[.](csv|json|txt)$', 1), '') AS format,
               CASE WHEN format IS NULL THEN NULL
                    WHEN contains(path, 'transactions') THEN 'transactions'
                    WHEN contains(path, 'social_posts') THEN 'social_posts'
                    WHEN contains(path, 'ads') THEN 'ads'
                    WHEN contains(path, 'server_logs') THEN 'logs' END AS topic
        FROM {files})"""


LATEST_FILES = routed_files(first_per_key("landing_files", "path", "modified_at DESC"))


def last_versions_before(*days: str) -> str:
    """Each path's last version before each day and at the end, with the number of the first ``scan`` to see it."""
    scan = " + ".join(f"({utc('modified_at')} >= '{day}')::INTEGER" for day in days)
    return routed_files(
        first_per_key(
            f"(SELECT *, 1 + {scan} AS scan FROM landing_files)",
            "path, scan",
            "modified_at DESC",
        )
    )


CSV_LINES = r"""[
    regexp_replace(line, '\r$', '')
    FOR line IN regexp_extract_all(regexp_replace(content, '^\x{feff}', ''),
                                   '(?m)(?:(?:^|,)"(?:[^"]|"")*"|[^\n])+')
    IF line <> chr(13)]"""


def csv_cells(line: str) -> str:
    return f"""[
        CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1)]"""


def csv_records(files: str) -> str:
    """Each data line of the CSV files with its ``cells`` and the header's ``names``."""
    return f"""(
        SELECT * EXCLUDE (lines), {csv_cells("line")} AS cells
        FROM (SELECT * REPLACE (NULL AS lines), {csv_cells("lines[1]")} AS names, unnest(lines[2:]) AS line,
                     unnest(range(1, len(lines))) AS position
              FROM (SELECT path, modified_at, topic, {CSV_LINES} AS lines FROM {files} WHERE format = 'csv')))"""


def file_records(files: str = LATEST_FILES) -> str:
    """``(path, modified_at, topic, format, record)`` for each accepted record of some routed files."""
    return rf"""(
        SELECT path, modified_at, topic, 'csv' AS format,
               to_json(map_from_entries([(name, nullif(cells[list_position(names, name)], ''))
                                         FOR name IN list_distinct(names)]))::VARCHAR AS record
        FROM {csv_records(files)} WHERE len(cells) <= len(names)
        UNION ALL
        SELECT path, modified_at, topic, format,
               unnest(json_extract({json_of_type("content", "ARRAY")}, '$[*]'))::VARCHAR
        FROM {files} WHERE format = 'json'
        UNION ALL
        SELECT path, modified_at, topic, 'txt',
               json_object('date', {first_word("line")}[2:],
                           'content', regexp_replace(line, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))::VARCHAR
        FROM (SELECT path, modified_at, topic,
                     unnest(regexp_split_to_array(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS line
              FROM {files} WHERE format = 'txt' AND content <> ''))"""


RECORD_ID = f"""CASE topic WHEN 'transactions' THEN {field("transaction_id")} WHEN 'ads' THEN {field("ad_id")}
                           WHEN 'logs' THEN {field("content")} ELSE {field("post_id")} END"""


def sessions(timed_actions: str) -> str:
    """Actions with the number of their user's ``session``."""
    return f"""(
        SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY acted_at) AS session
        FROM (SELECT *, epoch(acted_at) - epoch(lag(acted_at) OVER (PARTITION BY user_id ORDER BY acted_at)) AS pause
              FROM {timed_actions} WHERE user_id <> -1))"""


_REPORTS = {
    "top-products": ("product_id", "count(*)", "n_transactions"),
    "ads-performance": ("ad_name", "avg(ctr)", "avg_ctr"),
    "logs-summary": ("user_id", "avg(response_time)", "avg_response_time"),
}


def ranking(report: str, cleansed: str, per: str | None = None) -> str:
    item, aggregate, measure = _REPORTS[report]
    keys = f"{per}, {item}" if per else item
    return top_ten(
        f"(SELECT {keys}, {aggregate} AS {measure} FROM {cleansed} GROUP BY ALL)",
        measure,
        item,
        per,
    )


def report_lines(*cleansed: str, per: str | None = None) -> str:
    """One statement for the three reports, from cleansed transactions, ads and logs."""
    return " UNION ALL ".join(
        f"""SELECT '{report}' AS report, {f"{per}," if per else ""} rank, {item}::VARCHAR AS item,
                   {measure}::DOUBLE AS measure
            FROM {ranking(report, rows, per)}"""
        for (report, (item, _, measure)), rows in zip(_REPORTS.items(), cleansed)
    )
