"""Jobs for the id dictionaries and the logins and signups that depend on them."""
