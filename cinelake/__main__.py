from cinelake.cli import main

main()
