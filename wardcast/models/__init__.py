"""Ten classifier families with data-parallel training that fits many models at once."""
