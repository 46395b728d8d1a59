"""``DataFrame -> DataFrame`` building blocks; jobs in ``lendwatch.plans`` compose them."""
