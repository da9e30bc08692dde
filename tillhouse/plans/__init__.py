"""The batch pipeline: cleaned sales, the star schema, five marts, and the lake that stores them."""
