"""Jobs that store label events and summarise the periods before and after them."""
