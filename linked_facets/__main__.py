from linked_facets.cli import main

main()
