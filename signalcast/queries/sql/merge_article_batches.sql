SELECT file_name[6:-26] AS category, try_strptime(file_name[-24:-6], '%Y-%m-%d_%H_%M_%S') AS batch_start,
       try_cast(item ->> 'article_id' AS BIGINT) AS article_id, item ->> 'site' AS site, item ->> 'title' AS title,
       item ->> 'lang' AS lang, item ->> 'site_type' AS site_type, try_cast(item -> 'locations'
           AS VARCHAR[]) AS locations,
       item ->> 'published' AS published, item ->> 'crawled' AS crawled
FROM landed_articles
WHERE regexp_full_match(file_name, 'News_.+_\d{4}-\d\d-\d\d_\d\d_\d\d_\d\d\.json') AND batch_start IS NOT NULL
