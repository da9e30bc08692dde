"""Reports on the cleaned sales and the star schema, for the dashboard, the board and the operations teams."""
