-- Regular expressions stand in for an HTML parser. They cover lists that aren't nested, and the entities below.
WITH pages AS (
    SELECT isin, regexp_replace(html, '(?is)<!--.*?(-->|$)|<script.*?(</script>|$)', '<br>', 'g') AS html
    FROM instrument_pages
    WHERE html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY isin ORDER BY fetched_at DESC, fetch_id DESC) = 1
), lists AS (
    SELECT isin,
           array_to_string(regexp_extract_all(html, '(?s)<(?i:ul)[^>]*param_list[^>]*>.*?(</(?i:ul)>|$)'), '') AS html
    FROM pages
), items AS (
    SELECT isin, place, regexp_extract(item, '(?i)<span[^>]*>([^<]*)', 1) AS label,
           regexp_extract(item, '<(?i:div[^>]*class)=["'']?[^"''>]*value[^>]*>(<br>|<[bi]>[^<]*</[bi]>)*([^<]*)', 2)
               .replace('&nbsp;', chr(160)).replace('&#171;', '«').replace('&raquo;', '»').replace('&amp;', '&') AS text
    FROM lists, unnest(regexp_split_to_array(html, '(?i)<li')) WITH ORDINALITY AS listed(item, place)
)
SELECT isin,
       arg_min(text, place) FILTER (label = 'Объект инвестирования') AS asset_type,
       arg_min(text, place) FILTER (label = 'География инвестирования') AS geography,
       arg_min(text, place) FILTER (label = 'Валюта фонда') AS currency
FROM pages LEFT JOIN (FROM items WHERE text <> '') USING (isin)
GROUP BY isin
