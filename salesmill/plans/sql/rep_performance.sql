SELECT * FROM rep_view
