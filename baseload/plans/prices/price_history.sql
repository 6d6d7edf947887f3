-- A new version starts wherever the edition before did not list the rate at the same price.
WITH listings AS (
    SELECT catalog_name, ratecode, edition_no, published_at, replaced_at,
           last(priceperunit ORDER BY line_no) AS priceperunit
    FROM {{price_files_load}} JOIN {{numbered_editions}} USING (file_id)
    WHERE ratecode <> ''
    GROUP BY ALL
), versioned AS (
    SELECT this.*,
           count(*) FILTER (previous.ratecode IS NULL) OVER (
               PARTITION BY this.catalog_name, this.ratecode ORDER BY this.edition_no
           )::INTEGER AS version_no
    FROM listings this
    LEFT JOIN listings previous
      ON (previous.catalog_name, previous.ratecode, previous.priceperunit, previous.edition_no + 1)
       = (this.catalog_name, this.ratecode, this.priceperunit, this.edition_no)
)
SELECT catalog_name, ratecode, version_no, priceperunit,
       min(published_at) AS valid_from,
       last(replaced_at ORDER BY edition_no) AS valid_to
FROM versioned
GROUP BY ALL
