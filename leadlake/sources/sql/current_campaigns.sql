SELECT *
FROM campaigns
WHERE campaign_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY campaign_id
    ORDER BY updated_at DESC NULLS LAST, extracted_at DESC NULLS LAST, platform DESC NULLS LAST,
        source DESC NULLS LAST, daily_spend DESC NULLS LAST, clicks DESC NULLS LAST,
        campaign_date DESC NULLS LAST, ad_format DESC NULLS LAST, conversion_rate DESC NULLS LAST,
        region DESC NULLS LAST, run_id DESC NULLS LAST
) = 1
