"""Building blocks for the DuckDB statements that state query results.

The statements run over views named after the tables (members, films, film_ratings, ...).
"""

from __future__ import annotations


def ctrim(x: str) -> str:
    """DuckDB: strip characters U+0000 to U+0020 at both ends."""
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def genre_items(x: str) -> str:
    """DuckDB: '|'-split genres with trailing empty items dropped; '' and '|' give []."""
    s = rf"regexp_replace({x}, '\|+$', '')"
    return f"CASE WHEN {x} IS NULL THEN NULL WHEN {s} = '' THEN []::VARCHAR[] ELSE string_split({s}, '|') END"


def short_title(x: str) -> str:
    """DuckDB: title without parenthesised numbers and the non-word run before them."""
    return ctrim(rf"regexp_replace({x}, '[^A-Za-z0-9_]+\([0-9]+\)', '', 'g')")


def is_male(x: str = "gender") -> str:
    return f"coalesce(lower({ctrim(x)}) = 'm', false)"


def genre_match(x: str = "genres") -> str:
    return f"coalesce(({x} LIKE '%Action%' OR {x} LIKE '%Drama%'), false)"


def whole(x: str, t: str = "BIGINT") -> str:
    return f"(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS {t}) IS NOT NULL)"


def decimal(x: str) -> str:
    return rf"regexp_full_match({x}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')"


def rating_fields(src: str = "rating_lines") -> str:
    """DuckDB: feed rows with trimmed '::' fields f and a classification reason."""
    f = "f"
    return f"""
    SELECT *, CASE
        WHEN {ctrim('line')} = '' THEN 'blank'
        WHEN len({f}) < 3 THEN 'too_few_fields'
        WHEN NOT {whole(f + '[1]')} THEN 'bad_user_id'
        WHEN NOT {whole(f + '[2]')} THEN 'bad_movie_id'
        WHEN NOT {decimal(f + '[3]')} THEN 'bad_rating'
      END AS reason
    FROM (SELECT *, list_transform(string_split(line, '::'), lambda x: {ctrim('x')}) AS f FROM {src})
    """


def valid_feed_ratings(src: str = "rating_lines") -> str:
    """DuckDB: one typed row per valid (file, line_no) of the rating feed."""
    ts = (
        f"CASE WHEN len(f) >= 4 AND {whole('f[4]')} AND TRY_CAST(f[4] AS BIGINT) "
        "BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(CAST(f[4] AS BIGINT)) END"
    )
    return f"""
    SELECT DISTINCT file, line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS movie_id,
           CAST(f[3] AS DOUBLE) AS rating, {ts} AS ts, received_at
    FROM ({rating_fields(src)}) WHERE reason IS NULL
    """


def member_fields(src: str = "member_lines") -> str:
    f = "f"
    return f"""
    SELECT *, CASE
        WHEN {ctrim('line')} = '' THEN 'blank'
        WHEN len({f}) < 5 THEN 'too_few_fields'
        WHEN NOT {whole(f + '[1]')} THEN 'bad_user_id'
        WHEN {f}[3] <> '' AND NOT {whole(f + '[3]', 'INTEGER')} THEN 'bad_age'
      END AS reason
    FROM (SELECT *, list_transform(string_split(line, '::'), lambda x: {ctrim('x')}) AS f FROM {src})
    """


def valid_member_lines() -> str:
    """DuckDB: one typed row per valid (file, line_no) of the member feed."""
    return f"""
    SELECT DISTINCT file, line_no, received_at, CAST(f[1] AS BIGINT) AS user_id, nullif(f[2], '') AS gender,
           CAST(nullif(f[3], '') AS INTEGER) AS age, nullif(f[4], '') AS occupation, nullif(f[5], '') AS zip
    FROM ({member_fields()}) WHERE reason IS NULL
    """


def zip_means() -> str:
    return f"""
    SELECT {ctrim('zip')} AS zip, avg(age) AS avg_age FROM members
    WHERE age IS NOT NULL AND zip IS NOT NULL AND {ctrim('zip')} <> ''
    GROUP BY 1
    """


def occupation_lookup() -> str:
    return f"SELECT {ctrim('key')} AS key, max({ctrim('value')}) AS value FROM occupation_codes GROUP BY 1"


def user_counts() -> str:
    return "SELECT user_id, count(*) AS n_ratings FROM film_ratings GROUP BY user_id"
