SELECT * FROM summary_view
