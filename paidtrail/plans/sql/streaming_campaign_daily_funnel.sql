-- After all input the maintained funnel equals the funnel of the full mart.
{{campaign_daily_funnel}}
