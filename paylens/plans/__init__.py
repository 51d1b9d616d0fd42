"""End-to-end plans: the payments mart, the revenue mart and the reports built on them."""
