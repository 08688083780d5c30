SELECT (row_number() OVER (ORDER BY sale_day DESC, category, sub_category NULLS FIRST, region, state, city, segment,
                                    rep_name, department, channel, status))::INTEGER AS place, *
FROM summary_view
QUALIFY place <= 10
