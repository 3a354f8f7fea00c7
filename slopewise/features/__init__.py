"""Feature preprocessing, with statistics fitted only on the rows the caller provides."""
