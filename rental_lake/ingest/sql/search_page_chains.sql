-- uses: answered_fetches, search_result_cards
WITH RECURSIVE search_pages AS (
    SELECT crawl_id, page_cursor, fetch_id,
        nullif(document ->> '$.data.presentation.staysSearch.results.paginationInfo.nextPageCursor',
            '') AS next_cursor,
        (SELECT count(*) FROM search_result_cards c WHERE c.fetch_id = f.fetch_id) AS cards
    FROM answered_fetches f
    WHERE kind = 'search' AND page_cursor IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY crawl_id, page_cursor ORDER BY fetched_at DESC, fetch_id DESC) = 1
), walk AS (
    SELECT *, [page_cursor] AS visited FROM search_pages WHERE page_cursor = ''
    UNION ALL
    SELECT p.*, list_append(w.visited, p.page_cursor)
    FROM walk w JOIN search_pages p ON p.crawl_id = w.crawl_id AND p.page_cursor = w.next_cursor
    WHERE w.cards > 0 AND NOT list_contains(w.visited, p.page_cursor)
)
SELECT crawl_id, CAST(len(visited) AS INT) AS page_number, fetch_id, CAST(cards AS INT) AS cards,
    CASE
        WHEN cards = 0 THEN 'no_results'
        WHEN next_cursor IS NULL THEN 'end'
        WHEN list_contains(visited, next_cursor) THEN 'loop'
        WHEN len(visited) = max(len(visited)) OVER (PARTITION BY crawl_id) THEN 'broken'
    END AS stop_reason
FROM walk
