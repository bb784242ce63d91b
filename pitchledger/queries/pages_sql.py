"""DuckDB SQL equivalent of the page index. Extraction is omitted because SQL cannot build the element tree it needs."""

from __future__ import annotations

CLASSIFIED_FETCHES = r"""
SELECT DISTINCT ON (fetch_id) *,
    CASE WHEN segment IN ('startseite', 'profil', 'leistungsdaten', 'verletzungen', 'transfers')
        THEN segment ELSE 'other' END AS kind,
    coalesce(regexp_matches(
        regexp_replace(html, '(?is)<!--.*?(-->|$)|<script\b.*?(</script>|$)|<style\b.*?(</style>|$)', '', 'g'),
        '<[a-zA-Z]([^>"]|"[^"]*")*\s(?i:class)=(["'']([^"''>]*\s)?)?data-header[\s"''>]'), false) AS loaded
FROM (SELECT *, regexp_extract(url, '^[^/]*//[^/?#]*/[^/?#]*/([^/?#]*)', 1) AS segment FROM stored_pages)"""

CURRENT_PAGE_INDEX = f"""
SELECT url, fetch_id, CAST(timezone('UTC', fetched_at) AS TIMESTAMP) AS fetched_at, kind,
    count(*) OVER (PARTITION BY url) AS copies, loaded
FROM ({CLASSIFIED_FETCHES}) QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1"""
