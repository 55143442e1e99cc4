-- uses: staffing_trend
SELECT * FROM staffing_trend
