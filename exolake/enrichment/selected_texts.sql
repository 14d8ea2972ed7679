-- The selected text of the crawl's pages and of the article pages, by walking their tags one at a
-- time. Of the named character references, only the common ones are known here.
WITH RECURSIVE documents(source, id, html, outer_tag, outer_class, inner_tag) AS (
    SELECT 'crawl', fetch_id, html, 'div', 'custom-field', 'span'
    FROM catalog_pages WHERE http_status < 400
    UNION
    SELECT 'articles', page_id, html, 'article', NULL, 'h1' FROM pages
), cut AS (
    SELECT * EXCLUDE (html), regexp_extract_all(
        html,
        '(?is)<!--.*?(-->|$)|<script\b.*?(</script\s*>|$)|<style\b.*?(</style\s*>|$)'
        || '|<[a-z/!?](=\s*"[^"]*"|=\s*''[^'']*''|[^>])*>?|([^<]|<[^a-z/!?<])+|<'
    ) AS tokens
    FROM documents
), tokens AS MATERIALIZED (
    SELECT source, id, place, inner_tag,
           lower(regexp_extract(token, '(?i)^<([a-z][^\s/>]*)', 1)) AS opens,
           lower(regexp_extract(token, '(?i)^</([a-z][^\s/>]*)', 1)) AS closes,
           opens = outer_tag AND (outer_class IS NULL OR list_contains(regexp_split_to_array(
               regexp_extract(token, '(?i)\sclass\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1), '["''\s]'
           ), outer_class)) AS is_outer,
           if(regexp_matches(token, '(?i)^<[a-z/!?]'), NULL, token) AS piece
    FROM (
        SELECT * EXCLUDE (tokens), generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token
        FROM cut
    )
), walk(source, id, place, stack, outer_depth, inner_depth, piece) AS (
    SELECT source, id, 0::BIGINT, []::VARCHAR[], NULL::BIGINT, NULL::BIGINT, NULL::VARCHAR FROM cut
    UNION ALL
    SELECT t.source, t.id, t.place,
           CASE WHEN list_contains(stack, closes)
                THEN stack[:len(stack) - list_position(list_reverse(stack), closes)]
                WHEN opens IN ('', 'script', 'style', 'br', 'hr', 'img', 'input', 'link', 'meta')
                THEN stack
                ELSE list_append(stack, opens) END,
           CASE WHEN outer_depth <= len(stack) THEN outer_depth
                WHEN is_outer THEN len(stack) + 1 END,
           coalesce(inner_depth,
                    CASE WHEN outer_depth <= len(stack) AND opens = inner_tag
                        THEN len(stack) + 1 END),
           t.piece
    FROM walk w
    JOIN tokens t ON t.source = w.source AND t.id = w.id AND t.place = w.place + 1
    WHERE inner_depth IS NULL OR inner_depth <= len(stack)
), decoded AS (
    SELECT source, id, place, array_to_string([
        CASE WHEN part ILIKE '&#x%' THEN chr(('0x' || part[4:-2])::INTEGER)
             WHEN part LIKE '&#%' THEN chr(part[3:-2]::INTEGER)
             ELSE coalesce(MAP {
                 '&amp': '&', '&lt': '<', '&gt': '>', '&quot': '"', '&nbsp': chr(160),
                 '&copy': '©', '&middot': '·'
             }[rtrim(part, ';')], part) END
        FOR part IN regexp_extract_all(piece, '(?is)&#x[0-9a-f]+;|&#[0-9]+;|&[a-z]+;?|.')
    ], '') AS piece
    FROM walk
    WHERE inner_depth IS NOT NULL
)
SELECT source, id, lower(coalesce(
    string_agg(regexp_replace(piece, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '' ORDER BY place), ''
)) AS description
FROM decoded
GROUP BY source, id
