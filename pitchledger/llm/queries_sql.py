"""Brute-force reference implementations of corpus queries in DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_PUNCTUATION_SPLIT_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, other FROM links
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, min(other) AS class_id, count(*) AS class_size, any_value(n_links) AS n_links,
    doc_id = min(other) AS kept
FROM reached JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT doc_id, {_PUNCTUATION_SPLIT_WORDS} AS words FROM documents
), windows AS (
    SELECT item_id::VARCHAR AS item, unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM (SELECT item_id, {_PUNCTUATION_SPLIT_WORDS} AS words FROM benchmark) WHERE len(words) > 0
), phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start,
        unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT len(phrase) AS n FROM windows)
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + len(phrase))) AS place FROM phrases JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

EXACT_COPIES = r"""
SELECT doc_id, min(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
    doc_id = min(doc_id) OVER equals AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised FROM documents)
WINDOW equals AS (PARTITION BY normalised)
"""

# Builds trie nodes from a `paths` table with columns `conv_id` and `path` (a list of turns with `role` and `text`).
TRIE_NODES_FROM_PATHS = r"""
prefixes AS (
    SELECT conv_id, depth, path[:depth] AS prefix, depth = len(path) AS ends
    FROM (SELECT *, unnest(range(len(path) + 1)) AS depth FROM paths)
), nodes AS (
    SELECT prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
        (count(*) - 1) * len(regexp_extract_all(coalesce(prefix[-1].text, ''), '[^\x20\x09-\x0D]+')) AS saved,
        sha256(coalesce(string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (ends), '')) AS ends_sha256
    FROM prefixes GROUP BY prefix, depth
), families AS (
    SELECT prefix[:depth - 1] AS prefix, count(*) AS n_children FROM nodes WHERE depth > 0 GROUP BY 1
), subtrees AS (
    SELECT prefix[:top] AS prefix, count(*) - count(n_children) AS n_leaves, sum(saved)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS top FROM nodes LEFT JOIN families USING (prefix)) GROUP BY 1
)
SELECT nodes.conv_id, nodes.depth, parents.conv_id AS parent_conv_id, nodes.n_convs,
    coalesce(n_children, 0) AS n_children, n_leaves, saved_tokens, nodes.ends_sha256
FROM nodes JOIN subtrees USING (prefix) LEFT JOIN families USING (prefix)
LEFT JOIN nodes parents ON parents.depth = nodes.depth - 1 AND parents.prefix = nodes.prefix[:nodes.depth - 1]
"""

ORDERED_TURNS = """
SELECT conv_id, list({'role': role, 'text': text} ORDER BY turn NULLS FIRST, role, text) AS path
FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations) GROUP BY conv_id
"""

CONVERSATION_PREFIXES = f"WITH paths AS ({ORDERED_TURNS}), {TRIE_NODES_FROM_PATHS}"
