"""Jobs that build all of the site's serving tables and copy tables between stores."""
